-- Customers flattened with city, state and region.
SELECT cu.customer_id, cu.customer_name, ci.city, ci.state, r.region
FROM store_customer cu JOIN store_city ci ON cu.city_id = ci.city_id
JOIN store_region r ON ci.region_id = r.region_id
