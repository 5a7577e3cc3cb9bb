-- Stored order lines the fact leaves out, with the first reason that applies.
WITH dc AS (SELECT s.sub_category_id FROM subcategory_master s JOIN category_master c USING (category_id)),
du AS (SELECT cu.customer_id FROM store_customer cu JOIN store_city ci USING (city_id)
       JOIN store_region r ON ci.region_id = r.region_id)
SELECT order_id, reason FROM (
  SELECT o.order_id, CASE
    WHEN o.sub_category_id IS NULL THEN 'null_sub_category'
    WHEN o.sub_category_id NOT IN (SELECT sub_category_id FROM dc) THEN 'unknown_sub_category'
    WHEN o.customer_id NOT IN (SELECT customer_id FROM du) THEN 'unknown_customer' END AS reason
  FROM store_order o) WHERE reason IS NOT NULL
