-- Subcategories bought together: every pair within a basket, by a join of the baskets with themselves.
WITH dim_category AS (
  SELECT s.sub_category_id, s.sub_category, c.category
  FROM subcategory_master s JOIN category_master c ON s.category_id = c.category_id),
dim_customer AS (
  SELECT cu.customer_id FROM store_customer cu JOIN store_city ci ON cu.city_id = ci.city_id
  JOIN store_region r ON ci.region_id = r.region_id),
fact_order AS (
  SELECT o.* FROM store_order o
  WHERE o.sub_category_id IN (SELECT sub_category_id FROM dim_category)
    AND o.customer_id IN (SELECT customer_id FROM dim_customer)),
held AS (SELECT DISTINCT order_number, sub_category_id FROM fact_order WHERE order_number IS NOT NULL),
singles AS (SELECT sub_category_id, count(*) AS n FROM held GROUP BY ALL),
total AS (SELECT count(DISTINCT order_number) AS n FROM held),
pairs AS (
  SELECT a.sub_category_id AS first_id, b.sub_category_id AS second_id, count(*) AS baskets
  FROM held a JOIN held b ON a.order_number = b.order_number AND a.sub_category_id < b.sub_category_id
  GROUP BY ALL)
SELECT first_id, second_id, x.sub_category AS first_name, y.sub_category AS second_name, baskets,
  baskets / total.n AS support, baskets / f.n AS confidence, (baskets / f.n) / (s.n / total.n) AS lift
FROM pairs JOIN singles f ON f.sub_category_id = first_id JOIN singles s ON s.sub_category_id = second_id
JOIN dim_category x ON x.sub_category_id = first_id JOIN dim_category y ON y.sub_category_id = second_id, total
