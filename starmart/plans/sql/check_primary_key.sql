-- Ids repeated in the six entities normalization builds from the extract.
WITH r AS (
  SELECT row_number() OVER (ORDER BY p) AS region_id, region
  FROM (SELECT region, min(row_pos) AS p FROM sales_extract GROUP BY region)),
c AS (
  SELECT row_number() OVER (ORDER BY p) AS city_id, city, state, region
  FROM (SELECT city, state, region, min(row_pos) AS p FROM sales_extract GROUP BY ALL)),
city AS (SELECT c.city_id, c.city, c.region, r.region_id FROM c LEFT JOIN r ON c.region IS NOT DISTINCT FROM r.region),
u AS (
  SELECT row_number() OVER (ORDER BY p) AS customer_id, customer_name, city, region
  FROM (SELECT customer_name, city, region, min(row_pos) AS p FROM sales_extract GROUP BY ALL)),
customer AS (SELECT u.*, city.city_id FROM u LEFT JOIN city
  ON u.city IS NOT DISTINCT FROM city.city AND u.region IS NOT DISTINCT FROM city.region),
k AS (
  SELECT row_number() OVER (ORDER BY p) AS category_id, category
  FROM (SELECT category, min(row_pos) AS p FROM sales_extract GROUP BY category)),
s AS (
  SELECT row_number() OVER (ORDER BY p) AS sub_category_id, sub_category, category
  FROM (SELECT category, sub_category, min(row_pos) AS p FROM sales_extract GROUP BY ALL)),
sub AS (SELECT s.*, k.category_id FROM s LEFT JOIN k ON s.category IS NOT DISTINCT FROM k.category),
lines AS (
  SELECT row_number() OVER (ORDER BY row_pos) AS order_id, * FROM (
    SELECT min(row_pos) AS row_pos, order_number, customer_name, category, sub_category, city, order_date,
           region, sales, discount, profit, state FROM sales_extract GROUP BY ALL)),
orders AS (
  SELECT l.order_id FROM lines l
  LEFT JOIN customer cu ON l.customer_name IS NOT DISTINCT FROM cu.customer_name
    AND l.city IS NOT DISTINCT FROM cu.city AND l.region IS NOT DISTINCT FROM cu.region
  LEFT JOIN sub ON l.sub_category IS NOT DISTINCT FROM sub.sub_category AND l.category IS NOT DISTINCT FROM sub.category)
SELECT 'region' AS table_name, CAST(region_id AS BIGINT) AS id, count(*) AS occurrences FROM r GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'city', city_id, count(*) FROM city GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customer', customer_id, count(*) FROM customer GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'category', category_id, count(*) FROM k GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'sub_category', sub_category_id, count(*) FROM sub GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order', order_id, count(*) FROM orders GROUP BY 2 HAVING count(*) > 1
