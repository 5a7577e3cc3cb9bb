-- Category share of each region's sales.
WITH dim_category AS (
  SELECT s.sub_category_id, s.sub_category, c.category
  FROM subcategory_master s JOIN category_master c ON s.category_id = c.category_id),
dim_customer AS (
  SELECT cu.customer_id, cu.customer_name, ci.city, ci.state, r.region
  FROM store_customer cu JOIN store_city ci ON cu.city_id = ci.city_id
  JOIN store_region r ON ci.region_id = r.region_id),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date,
    CAST(month(d) AS BIGINT) AS month, CAST(year(d) AS BIGINT) AS year,
    CAST(CASE WHEN isodow(d) <= 5 THEN 1 ELSE 0 END AS TINYINT) AS weekday_flag
  FROM (SELECT DISTINCT order_date AS d FROM store_order WHERE order_date IS NOT NULL)),
fact_order AS (
  SELECT o.order_id,
    CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_id,
    o.customer_id, o.sub_category_id, o.order_number, o.sales, o.discount, o.profit
  FROM store_order o
  WHERE o.sub_category_id IN (SELECT sub_category_id FROM dim_category)
    AND o.customer_id IN (SELECT customer_id FROM dim_customer))
SELECT region, category, CAST(s AS DOUBLE) AS sales,
  CAST(CASE WHEN sum(s) OVER (PARTITION BY region) <> 0 THEN s / sum(s) OVER (PARTITION BY region) END AS DOUBLE) AS share
FROM (SELECT u.region, c.category, sum(f.sales) AS s FROM fact_order f
      JOIN dim_customer u USING (customer_id) JOIN dim_category c USING (sub_category_id) GROUP BY ALL)
