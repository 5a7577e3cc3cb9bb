-- Rows, non-null and null counts per column, and measure statistics.
SELECT '*' AS column_name, 'rows' AS statistic, CAST(count(*) AS DOUBLE) AS value FROM sales_extract
UNION ALL SELECT 'order_number', 'non_null', CAST(count(order_number) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'order_number', 'nulls', CAST(count(*) - count(order_number) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'customer_name', 'non_null', CAST(count(customer_name) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'customer_name', 'nulls', CAST(count(*) - count(customer_name) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'category', 'non_null', CAST(count(category) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'category', 'nulls', CAST(count(*) - count(category) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'sub_category', 'non_null', CAST(count(sub_category) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'sub_category', 'nulls', CAST(count(*) - count(sub_category) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'city', 'non_null', CAST(count(city) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'city', 'nulls', CAST(count(*) - count(city) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'order_date', 'non_null', CAST(count(order_date) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'order_date', 'nulls', CAST(count(*) - count(order_date) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'region', 'non_null', CAST(count(region) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'region', 'nulls', CAST(count(*) - count(region) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'sales', 'non_null', CAST(count(sales) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'sales', 'nulls', CAST(count(*) - count(sales) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'discount', 'non_null', CAST(count(discount) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'discount', 'nulls', CAST(count(*) - count(discount) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'profit', 'non_null', CAST(count(profit) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'profit', 'nulls', CAST(count(*) - count(profit) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'state', 'non_null', CAST(count(state) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'state', 'nulls', CAST(count(*) - count(state) AS DOUBLE) FROM sales_extract
UNION ALL SELECT 'sales' AS column_name, s AS statistic, v AS value FROM (SELECT CAST(count(sales) AS DOUBLE) AS "count", avg(CAST(sales AS DOUBLE)) AS mean, stddev_samp(CAST(sales AS DOUBLE)) AS std, CAST(min(sales) AS DOUBLE) AS "min", quantile_cont(CAST(sales AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(sales AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(sales AS DOUBLE), 0.75) AS p75, CAST(max(sales) AS DOUBLE) AS "max" FROM sales_extract) UNPIVOT INCLUDE NULLS (v FOR s IN ("count", mean, std, "min", p25, p50, p75, "max"))
UNION ALL SELECT 'discount' AS column_name, s AS statistic, v AS value FROM (SELECT CAST(count(discount) AS DOUBLE) AS "count", avg(CAST(discount AS DOUBLE)) AS mean, stddev_samp(CAST(discount AS DOUBLE)) AS std, CAST(min(discount) AS DOUBLE) AS "min", quantile_cont(CAST(discount AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(discount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(discount AS DOUBLE), 0.75) AS p75, CAST(max(discount) AS DOUBLE) AS "max" FROM sales_extract) UNPIVOT INCLUDE NULLS (v FOR s IN ("count", mean, std, "min", p25, p50, p75, "max"))
UNION ALL SELECT 'profit' AS column_name, s AS statistic, v AS value FROM (SELECT CAST(count(profit) AS DOUBLE) AS "count", avg(CAST(profit AS DOUBLE)) AS mean, stddev_samp(CAST(profit AS DOUBLE)) AS std, CAST(min(profit) AS DOUBLE) AS "min", quantile_cont(CAST(profit AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(profit AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(profit AS DOUBLE), 0.75) AS p75, CAST(max(profit) AS DOUBLE) AS "max" FROM sales_extract) UNPIVOT INCLUDE NULLS (v FOR s IN ("count", mean, std, "min", p25, p50, p75, "max"))
