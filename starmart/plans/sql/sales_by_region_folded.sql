-- Sales by region ignoring case, accents and surrounding spaces.
WITH dim_customer AS (
  SELECT cu.customer_id, r.region FROM store_customer cu JOIN store_city ci ON cu.city_id = ci.city_id
  JOIN store_region r ON ci.region_id = r.region_id),
dim_category AS (SELECT s.sub_category_id FROM subcategory_master s JOIN category_master c ON s.category_id = c.category_id),
fact_order AS (SELECT * FROM store_order WHERE sub_category_id IN (SELECT sub_category_id FROM dim_category)
  AND customer_id IN (SELECT customer_id FROM dim_customer)),
per_region AS (SELECT u.region, sum(f.sales) AS s FROM fact_order f JOIN dim_customer u USING (customer_id) GROUP BY u.region)
SELECT min(region) AS region, count(*) AS spellings, CAST(sum(s) AS DOUBLE) AS total_sales FROM per_region
GROUP BY lower(strip_accents(regexp_replace(region, '^\s+|\s+$', '', 'g')))
