-- Distinct (category, subcategory) numbered by first line, with the category's id.
WITH k AS (
  SELECT row_number() OVER (ORDER BY first_pos) AS category_id, category
  FROM (SELECT category, min(row_pos) AS first_pos FROM sales_extract GROUP BY category)),
s AS (
  SELECT row_number() OVER (ORDER BY first_pos) AS sub_category_id, sub_category, category
  FROM (SELECT category, sub_category, min(row_pos) AS first_pos FROM sales_extract GROUP BY ALL))
SELECT CAST(s.sub_category_id AS BIGINT) AS sub_category_id, s.sub_category,
       CAST(k.category_id AS BIGINT) AS category_id
FROM s LEFT JOIN k ON s.category IS NOT DISTINCT FROM k.category
