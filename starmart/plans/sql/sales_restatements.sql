-- How each order month's sales grew with the months in which lines landed.
WITH sales AS (
  SELECT order_number, customer_name, category, sub_category, city, order_date, region, sales, discount, profit, state,
    CAST(date_trunc('month', min(loaded_at) AT TIME ZONE 'UTC') AS DATE) AS landed_month,
    string_split(replace(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', '-'), '-') AS p,
    regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS typed
  FROM sales_extract GROUP BY ALL),
dated AS (
  SELECT landed_month, sales, CAST(date_trunc('month', try_cast(CASE
    WHEN regexp_matches(typed, '^(\d{1,2}/\d{1,2}/\d{4}|\d{1,2}-\d{1,2}-\d{4})$') THEN p[3] || '-' || lpad(p[1], 2, '0') || '-' || lpad(p[2], 2, '0')
    WHEN regexp_matches(typed, '^\d{4}-\d{2}-\d{2}$') THEN typed END AS DATE)) AS DATE) AS order_month
  FROM sales),
months AS (
  SELECT order_month, landed_month, count(*) AS lines, coalesce(sum(sales), 0) AS added
  FROM dated WHERE order_month IS NOT NULL GROUP BY ALL)
SELECT order_month, landed_month, lines, CAST(added AS DOUBLE) AS added_sales,
  CAST(sum(added) OVER w AS DOUBLE) AS known_sales,
  CAST(sum(added) OVER w AS DOUBLE) / nullif(CAST(sum(added) OVER (PARTITION BY order_month) AS DOUBLE), 0) AS known_share
FROM months WINDOW w AS (PARTITION BY order_month ORDER BY landed_month)
