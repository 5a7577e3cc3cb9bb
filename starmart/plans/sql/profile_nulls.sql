-- Null count of each data column.
SELECT 'order_number' AS column_name, count(*) - count(order_number) AS nulls FROM sales_extract
UNION ALL SELECT 'customer_name' AS column_name, count(*) - count(customer_name) AS nulls FROM sales_extract
UNION ALL SELECT 'category' AS column_name, count(*) - count(category) AS nulls FROM sales_extract
UNION ALL SELECT 'sub_category' AS column_name, count(*) - count(sub_category) AS nulls FROM sales_extract
UNION ALL SELECT 'city' AS column_name, count(*) - count(city) AS nulls FROM sales_extract
UNION ALL SELECT 'order_date' AS column_name, count(*) - count(order_date) AS nulls FROM sales_extract
UNION ALL SELECT 'region' AS column_name, count(*) - count(region) AS nulls FROM sales_extract
UNION ALL SELECT 'sales' AS column_name, count(*) - count(sales) AS nulls FROM sales_extract
UNION ALL SELECT 'discount' AS column_name, count(*) - count(discount) AS nulls FROM sales_extract
UNION ALL SELECT 'profit' AS column_name, count(*) - count(profit) AS nulls FROM sales_extract
UNION ALL SELECT 'state' AS column_name, count(*) - count(state) AS nulls FROM sales_extract
