-- Distinct lines numbered by position, with customer and subcategory ids and the parsed date.
WITH c AS (
  SELECT row_number() OVER (ORDER BY first_pos) AS city_id, city, state, region
  FROM (SELECT city, state, region, min(row_pos) AS first_pos FROM sales_extract GROUP BY ALL)),
u AS (
  SELECT row_number() OVER (ORDER BY first_pos) AS customer_id, customer_name, city, region
  FROM (SELECT customer_name, city, region, min(row_pos) AS first_pos FROM sales_extract GROUP BY ALL)),
cust AS (
  SELECT u.customer_id, u.customer_name, u.city, u.region FROM u
  LEFT JOIN c ON u.city IS NOT DISTINCT FROM c.city AND u.region IS NOT DISTINCT FROM c.region),
s AS (
  SELECT row_number() OVER (ORDER BY first_pos) AS sub_category_id, sub_category, category
  FROM (SELECT category, sub_category, min(row_pos) AS first_pos FROM sales_extract GROUP BY ALL)),
lines AS (
  SELECT row_number() OVER (ORDER BY row_pos) AS order_id, *
  FROM (SELECT min(row_pos) AS row_pos, order_number, customer_name, category, sub_category, city,
               order_date, region, sales, discount, profit, state
        FROM sales_extract GROUP BY ALL)),
parsed AS (
  SELECT *, regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS t FROM lines)
SELECT CAST(p.order_id AS BIGINT) AS order_id, p.order_number, p.sales, p.discount, p.profit,
  CASE
    WHEN regexp_matches(t, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_cast(
      split_part(t, '/', 3) || '-' || lpad(split_part(t, '/', 1), 2, '0') || '-' || lpad(split_part(t, '/', 2), 2, '0') AS DATE)
    WHEN regexp_matches(t, '^\d{1,2}-\d{1,2}-\d{4}$') THEN try_cast(
      split_part(t, '-', 3) || '-' || lpad(split_part(t, '-', 1), 2, '0') || '-' || lpad(split_part(t, '-', 2), 2, '0') AS DATE)
    WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(t AS DATE)
  END AS order_date,
  CAST(cust.customer_id AS BIGINT) AS customer_id, CAST(s.sub_category_id AS BIGINT) AS sub_category_id
FROM parsed p
LEFT JOIN cust ON p.customer_name IS NOT DISTINCT FROM cust.customer_name
  AND p.city IS NOT DISTINCT FROM cust.city AND p.region IS NOT DISTINCT FROM cust.region
LEFT JOIN s ON p.sub_category IS NOT DISTINCT FROM s.sub_category
  AND p.category IS NOT DISTINCT FROM s.category
