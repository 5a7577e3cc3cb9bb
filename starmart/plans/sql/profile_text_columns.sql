-- Non-null, distinct, most frequent value and frequency per text column.
SELECT 'order_number' AS column_name, (SELECT count(order_number) FROM sales_extract) AS non_null, (SELECT count(DISTINCT order_number) FROM sales_extract) AS distinct_values, (SELECT order_number FROM sales_extract WHERE order_number IS NOT NULL GROUP BY order_number ORDER BY count(*) DESC, order_number LIMIT 1) AS top, (SELECT count(*) FROM sales_extract WHERE order_number IS NOT NULL GROUP BY order_number ORDER BY count(*) DESC LIMIT 1) AS freq
UNION ALL SELECT 'customer_name' AS column_name, (SELECT count(customer_name) FROM sales_extract) AS non_null, (SELECT count(DISTINCT customer_name) FROM sales_extract) AS distinct_values, (SELECT customer_name FROM sales_extract WHERE customer_name IS NOT NULL GROUP BY customer_name ORDER BY count(*) DESC, customer_name LIMIT 1) AS top, (SELECT count(*) FROM sales_extract WHERE customer_name IS NOT NULL GROUP BY customer_name ORDER BY count(*) DESC LIMIT 1) AS freq
UNION ALL SELECT 'category' AS column_name, (SELECT count(category) FROM sales_extract) AS non_null, (SELECT count(DISTINCT category) FROM sales_extract) AS distinct_values, (SELECT category FROM sales_extract WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top, (SELECT count(*) FROM sales_extract WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC LIMIT 1) AS freq
UNION ALL SELECT 'sub_category' AS column_name, (SELECT count(sub_category) FROM sales_extract) AS non_null, (SELECT count(DISTINCT sub_category) FROM sales_extract) AS distinct_values, (SELECT sub_category FROM sales_extract WHERE sub_category IS NOT NULL GROUP BY sub_category ORDER BY count(*) DESC, sub_category LIMIT 1) AS top, (SELECT count(*) FROM sales_extract WHERE sub_category IS NOT NULL GROUP BY sub_category ORDER BY count(*) DESC LIMIT 1) AS freq
UNION ALL SELECT 'city' AS column_name, (SELECT count(city) FROM sales_extract) AS non_null, (SELECT count(DISTINCT city) FROM sales_extract) AS distinct_values, (SELECT city FROM sales_extract WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1) AS top, (SELECT count(*) FROM sales_extract WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC LIMIT 1) AS freq
UNION ALL SELECT 'order_date' AS column_name, (SELECT count(order_date) FROM sales_extract) AS non_null, (SELECT count(DISTINCT order_date) FROM sales_extract) AS distinct_values, (SELECT order_date FROM sales_extract WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY count(*) DESC, order_date LIMIT 1) AS top, (SELECT count(*) FROM sales_extract WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY count(*) DESC LIMIT 1) AS freq
UNION ALL SELECT 'region' AS column_name, (SELECT count(region) FROM sales_extract) AS non_null, (SELECT count(DISTINCT region) FROM sales_extract) AS distinct_values, (SELECT region FROM sales_extract WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region LIMIT 1) AS top, (SELECT count(*) FROM sales_extract WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC LIMIT 1) AS freq
UNION ALL SELECT 'state' AS column_name, (SELECT count(state) FROM sales_extract) AS non_null, (SELECT count(DISTINCT state) FROM sales_extract) AS distinct_values, (SELECT state FROM sales_extract WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 1) AS top, (SELECT count(*) FROM sales_extract WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC LIMIT 1) AS freq
