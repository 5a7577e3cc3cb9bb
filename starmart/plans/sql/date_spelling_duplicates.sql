-- Distinct lines equal but for the spelling of the order date.
WITH kept AS (SELECT min(row_pos) AS row_pos, order_number, customer_name, category, sub_category, city, order_date, region, sales, discount, profit, state FROM sales_extract GROUP BY ALL)
SELECT min(row_pos) AS first_row_pos, order_day, count(*) AS lines FROM (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_cast(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 3) || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 2), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}-\d{1,2}-\d{4}$') THEN try_cast(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 3) || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 2), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS order_day FROM kept) WHERE order_day IS NOT NULL
GROUP BY order_number, customer_name, category, sub_category, city, region, sales, discount, profit, state, order_day HAVING count(*) >= 2
