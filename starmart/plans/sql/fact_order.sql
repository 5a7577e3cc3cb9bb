-- Stored order lines whose subcategory and customer are in their dimensions.
WITH dc AS (SELECT s.sub_category_id FROM subcategory_master s JOIN category_master c USING (category_id)),
du AS (SELECT cu.customer_id FROM store_customer cu JOIN store_city ci USING (city_id)
       JOIN store_region r ON ci.region_id = r.region_id)
SELECT o.order_id,
  CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_id,
  o.customer_id, o.sub_category_id, o.order_number, o.sales, o.discount, o.profit
FROM store_order o
WHERE o.sub_category_id IN (SELECT sub_category_id FROM dc)
  AND o.customer_id IN (SELECT customer_id FROM du)
