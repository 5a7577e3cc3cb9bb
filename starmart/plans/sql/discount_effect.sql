-- What a line's discount does to its sales and profit, within the same subcategory and month.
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
lines AS (
  SELECT category, sub_category_id, date_trunc('month', order_date) AS month,
    CAST(discount AS DOUBLE) AS d, CAST(sales AS DOUBLE) AS s, CAST(profit AS DOUBLE) AS p
  FROM fact_order JOIN dim_category USING (sub_category_id)
  WHERE order_date IS NOT NULL AND discount IS NOT NULL AND sales IS NOT NULL AND profit IS NOT NULL),
centred AS (
  SELECT category, d - avg(d) OVER w AS d, s - avg(s) OVER w AS s, p - avg(p) OVER w AS p
  FROM lines WINDOW w AS (PARTITION BY sub_category_id, month))
SELECT grouping(category) = 1 AS is_total, category, count(*) AS lines, sum(d * s) / sum(d * d) AS sales_slope,
  sum(d * p) / sum(d * d) AS profit_slope, sum(d * s) / sqrt(sum(d * d) * sum(s * s)) AS sales_correlation
FROM centred GROUP BY ROLLUP (category)
