-- Violations and pass or fail per integrity rule of the store and master files.
SELECT rule, table_name, column_name, violations, violations = 0 AS passed FROM (
SELECT 'unique' AS rule, 'store_region' AS table_name, 'region_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM store_region GROUP BY region_id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL SELECT 'max_length_45', 'store_region', 'region', (SELECT count(*) FROM store_region WHERE length(region) > 45)
UNION ALL SELECT 'unique' AS rule, 'store_city' AS table_name, 'city_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM store_city GROUP BY city_id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL SELECT 'not_null', 'store_city', 'region_id', (SELECT count(*) FROM store_city WHERE region_id IS NULL)
UNION ALL SELECT 'max_length_45', 'store_city', 'city', (SELECT count(*) FROM store_city WHERE length(city) > 45)
UNION ALL SELECT 'max_length_45', 'store_city', 'state', (SELECT count(*) FROM store_city WHERE length(state) > 45)
UNION ALL SELECT 'unique' AS rule, 'store_customer' AS table_name, 'customer_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM store_customer GROUP BY customer_id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL SELECT 'not_null', 'store_customer', 'city_id', (SELECT count(*) FROM store_customer WHERE city_id IS NULL)
UNION ALL SELECT 'max_length_45', 'store_customer', 'customer_name', (SELECT count(*) FROM store_customer WHERE length(customer_name) > 45)
UNION ALL SELECT 'unique' AS rule, 'store_order' AS table_name, 'order_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM store_order GROUP BY order_id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL SELECT 'not_null', 'store_order', 'customer_id', (SELECT count(*) FROM store_order WHERE customer_id IS NULL)
UNION ALL SELECT 'max_length_45', 'store_order', 'order_number', (SELECT count(*) FROM store_order WHERE length(order_number) > 45)
UNION ALL SELECT 'unique' AS rule, 'category_master' AS table_name, 'category_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM category_master GROUP BY category_id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL SELECT 'max_length_45', 'category_master', 'category', (SELECT count(*) FROM category_master WHERE length(category) > 45)
UNION ALL SELECT 'unique' AS rule, 'subcategory_master' AS table_name, 'sub_category_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM subcategory_master GROUP BY sub_category_id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL SELECT 'max_length_45', 'subcategory_master', 'sub_category', (SELECT count(*) FROM subcategory_master WHERE length(sub_category) > 45)
UNION ALL SELECT 'references', 'store_city', 'region_id', (SELECT count(*) FROM store_city WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM store_region))
UNION ALL SELECT 'references', 'store_customer', 'city_id', (SELECT count(*) FROM store_customer WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM store_city))
UNION ALL SELECT 'references', 'store_order', 'customer_id', (SELECT count(*) FROM store_order WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM store_customer))
UNION ALL SELECT 'references', 'store_order', 'sub_category_id', (SELECT count(*) FROM store_order WHERE sub_category_id IS NOT NULL AND sub_category_id NOT IN (SELECT sub_category_id FROM subcategory_master))
UNION ALL SELECT 'references', 'subcategory_master', 'category_id', (SELECT count(*) FROM subcategory_master WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category_master))
)
