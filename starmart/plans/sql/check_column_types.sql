-- Extract values over 45 code points and unreadable dates.
SELECT column_name, value, problem, count(*) AS lines FROM (
SELECT 'order_number' AS column_name, order_number AS value, 'too_long' AS problem FROM sales_extract WHERE length(order_number) > 45
UNION ALL SELECT 'customer_name' AS column_name, customer_name AS value, 'too_long' AS problem FROM sales_extract WHERE length(customer_name) > 45
UNION ALL SELECT 'category' AS column_name, category AS value, 'too_long' AS problem FROM sales_extract WHERE length(category) > 45
UNION ALL SELECT 'sub_category' AS column_name, sub_category AS value, 'too_long' AS problem FROM sales_extract WHERE length(sub_category) > 45
UNION ALL SELECT 'city' AS column_name, city AS value, 'too_long' AS problem FROM sales_extract WHERE length(city) > 45
UNION ALL SELECT 'region' AS column_name, region AS value, 'too_long' AS problem FROM sales_extract WHERE length(region) > 45
UNION ALL SELECT 'state' AS column_name, state AS value, 'too_long' AS problem FROM sales_extract WHERE length(state) > 45
UNION ALL SELECT 'order_date', order_date, 'bad_date' FROM sales_extract WHERE order_date IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_cast(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 3) || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 2), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}-\d{1,2}-\d{4}$') THEN try_cast(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 3) || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 2), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END) IS NULL
) GROUP BY ALL
