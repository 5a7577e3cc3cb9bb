-- Distinct regions numbered by their first line.
SELECT CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS region_id, region
FROM (SELECT region, min(row_pos) AS first_pos FROM sales_extract GROUP BY region)
