-- Store and master child keys that no parent row carries.
SELECT 'store_city' AS child_table, 'region_id' AS child_column, region_id AS child_key, count(*) AS child_rows
FROM store_city WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM store_region) GROUP BY region_id
UNION ALL SELECT 'store_customer', 'city_id', city_id, count(*)
FROM store_customer WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM store_city) GROUP BY city_id
UNION ALL SELECT 'store_order', 'customer_id', customer_id, count(*)
FROM store_order WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM store_customer) GROUP BY customer_id
UNION ALL SELECT 'store_order', 'sub_category_id', sub_category_id, count(*)
FROM store_order WHERE sub_category_id IS NOT NULL AND sub_category_id NOT IN (SELECT sub_category_id FROM subcategory_master) GROUP BY sub_category_id
UNION ALL SELECT 'subcategory_master', 'category_id', category_id, count(*)
FROM subcategory_master WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category_master) GROUP BY category_id
