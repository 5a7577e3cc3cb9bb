-- Rows missing a required store or fact value.
WITH dim_category AS (SELECT s.sub_category_id FROM subcategory_master s JOIN category_master c ON s.category_id = c.category_id),
dim_customer AS (SELECT cu.customer_id FROM store_customer cu JOIN store_city ci ON cu.city_id = ci.city_id
  JOIN store_region r ON ci.region_id = r.region_id),
fact_order AS (
  SELECT o.order_id, CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_id,
    o.customer_id, o.sub_category_id
  FROM store_order o WHERE o.sub_category_id IN (SELECT sub_category_id FROM dim_category)
    AND o.customer_id IN (SELECT customer_id FROM dim_customer))
SELECT 'store_city' AS table_name, 'region_id' AS column_name, city_id AS row_id FROM store_city WHERE region_id IS NULL
UNION ALL SELECT 'store_customer', 'city_id', customer_id FROM store_customer WHERE city_id IS NULL
UNION ALL SELECT 'store_order', 'customer_id', order_id FROM store_order WHERE customer_id IS NULL
UNION ALL SELECT 'fact_order', 'date_id', order_id FROM fact_order WHERE date_id IS NULL
UNION ALL SELECT 'fact_order', 'customer_id', order_id FROM fact_order WHERE customer_id IS NULL
UNION ALL SELECT 'fact_order', 'sub_category_id', order_id FROM fact_order WHERE sub_category_id IS NULL
