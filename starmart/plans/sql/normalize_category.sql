-- Distinct categories numbered by their first line.
SELECT CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS category_id, category
FROM (SELECT category, min(row_pos) AS first_pos FROM sales_extract GROUP BY category)
