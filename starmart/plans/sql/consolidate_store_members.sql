-- The ids under which customers, cities and regions survive once equal members are merged.
WITH region AS (
  SELECT region_id, nfc_normalize(lower(trim(region, E' \t\n\r'))) AS r FROM store_region),
kept_region AS (
  SELECT region_id, CASE WHEN r IS NULL THEN region_id ELSE min(region_id) OVER (PARTITION BY r) END AS kept_region_id FROM region),
city AS (
  SELECT city_id, nfc_normalize(lower(trim(city, E' \t\n\r'))) AS c, nfc_normalize(lower(trim(state, E' \t\n\r'))) AS s, kept_region_id
  FROM store_city JOIN kept_region USING (region_id)),
kept_city AS (
  SELECT city_id, kept_region_id, CASE WHEN c IS NULL OR s IS NULL THEN city_id
    ELSE min(city_id) OVER (PARTITION BY c, s, kept_region_id) END AS kept_city_id FROM city),
customer AS (
  SELECT customer_id, nfc_normalize(lower(trim(customer_name, E' \t\n\r'))) AS n, kept_city_id, kept_region_id
  FROM store_customer JOIN kept_city USING (city_id)),
lines AS (SELECT customer_id, count(*) AS n FROM store_order GROUP BY ALL)
SELECT c.customer_id, CASE WHEN c.n IS NULL THEN c.customer_id
    ELSE min(c.customer_id) OVER (PARTITION BY c.n, kept_city_id) END AS kept_customer_id,
  kept_city_id, kept_region_id, coalesce(l.n, 0) AS order_lines
FROM customer c LEFT JOIN lines l ON c.customer_id = l.customer_id
