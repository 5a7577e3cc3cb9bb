-- Distinct (name, city, region) numbered by first line; city id looked up by (city, region).
WITH c AS (
  SELECT row_number() OVER (ORDER BY first_pos) AS city_id, city, state, region
  FROM (SELECT city, state, region, min(row_pos) AS first_pos FROM sales_extract GROUP BY ALL)),
u AS (
  SELECT row_number() OVER (ORDER BY first_pos) AS customer_id, customer_name, city, region
  FROM (SELECT customer_name, city, region, min(row_pos) AS first_pos FROM sales_extract GROUP BY ALL))
SELECT CAST(u.customer_id AS BIGINT) AS customer_id, u.customer_name, CAST(c.city_id AS BIGINT) AS city_id
FROM u LEFT JOIN c ON u.city IS NOT DISTINCT FROM c.city AND u.region IS NOT DISTINCT FROM c.region
