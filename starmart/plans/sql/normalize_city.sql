-- Distinct (city, state, region) numbered by first line, with the region's id.
WITH r AS (
  SELECT row_number() OVER (ORDER BY first_pos) AS region_id, region
  FROM (SELECT region, min(row_pos) AS first_pos FROM sales_extract GROUP BY region)),
c AS (
  SELECT row_number() OVER (ORDER BY first_pos) AS city_id, city, state, region
  FROM (SELECT city, state, region, min(row_pos) AS first_pos FROM sales_extract GROUP BY ALL))
SELECT CAST(c.city_id AS BIGINT) AS city_id, c.city, c.state, CAST(r.region_id AS BIGINT) AS region_id
FROM c LEFT JOIN r ON c.region IS NOT DISTINCT FROM r.region
