-- Customers by the month of their first order, and how many of them buy again in later months.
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
active AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS sales
  FROM fact_order WHERE order_date IS NOT NULL GROUP BY ALL),
won AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY ALL),
size AS (SELECT cohort_month, count(*) AS cohort_customers FROM won GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, cohort_customers,
  count(*) AS active_customers, count(*) / cohort_customers AS retention,
  CAST(coalesce(sum(sales), 0) AS DOUBLE) AS sales
FROM active JOIN won USING (customer_id) JOIN size USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers
