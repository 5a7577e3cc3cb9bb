-- Position, type and non-null count of each data column.
SELECT CAST(1 AS INTEGER) AS position, 'order_number' AS column_name, 'STRING' AS data_type, count(order_number) AS non_null, count(*) AS total_rows FROM sales_extract
UNION ALL SELECT CAST(2 AS INTEGER) AS position, 'customer_name' AS column_name, 'STRING' AS data_type, count(customer_name) AS non_null, count(*) AS total_rows FROM sales_extract
UNION ALL SELECT CAST(3 AS INTEGER) AS position, 'category' AS column_name, 'STRING' AS data_type, count(category) AS non_null, count(*) AS total_rows FROM sales_extract
UNION ALL SELECT CAST(4 AS INTEGER) AS position, 'sub_category' AS column_name, 'STRING' AS data_type, count(sub_category) AS non_null, count(*) AS total_rows FROM sales_extract
UNION ALL SELECT CAST(5 AS INTEGER) AS position, 'city' AS column_name, 'STRING' AS data_type, count(city) AS non_null, count(*) AS total_rows FROM sales_extract
UNION ALL SELECT CAST(6 AS INTEGER) AS position, 'order_date' AS column_name, 'STRING' AS data_type, count(order_date) AS non_null, count(*) AS total_rows FROM sales_extract
UNION ALL SELECT CAST(7 AS INTEGER) AS position, 'region' AS column_name, 'STRING' AS data_type, count(region) AS non_null, count(*) AS total_rows FROM sales_extract
UNION ALL SELECT CAST(8 AS INTEGER) AS position, 'sales' AS column_name, 'DECIMAL(18,4)' AS data_type, count(sales) AS non_null, count(*) AS total_rows FROM sales_extract
UNION ALL SELECT CAST(9 AS INTEGER) AS position, 'discount' AS column_name, 'DECIMAL(18,4)' AS data_type, count(discount) AS non_null, count(*) AS total_rows FROM sales_extract
UNION ALL SELECT CAST(10 AS INTEGER) AS position, 'profit' AS column_name, 'DECIMAL(18,4)' AS data_type, count(profit) AS non_null, count(*) AS total_rows FROM sales_extract
UNION ALL SELECT CAST(11 AS INTEGER) AS position, 'state' AS column_name, 'STRING' AS data_type, count(state) AS non_null, count(*) AS total_rows FROM sales_extract
