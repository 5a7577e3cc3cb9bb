-- Count, mean, deviation, extremes and interpolated quartiles of the measures.
SELECT 'sales' AS column_name, s AS statistic, v AS value FROM (SELECT CAST(count(sales) AS DOUBLE) AS "count", avg(CAST(sales AS DOUBLE)) AS mean, stddev_samp(CAST(sales AS DOUBLE)) AS std, CAST(min(sales) AS DOUBLE) AS "min", quantile_cont(CAST(sales AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(sales AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(sales AS DOUBLE), 0.75) AS p75, CAST(max(sales) AS DOUBLE) AS "max" FROM sales_extract) UNPIVOT INCLUDE NULLS (v FOR s IN ("count", mean, std, "min", p25, p50, p75, "max"))
UNION ALL SELECT 'discount' AS column_name, s AS statistic, v AS value FROM (SELECT CAST(count(discount) AS DOUBLE) AS "count", avg(CAST(discount AS DOUBLE)) AS mean, stddev_samp(CAST(discount AS DOUBLE)) AS std, CAST(min(discount) AS DOUBLE) AS "min", quantile_cont(CAST(discount AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(discount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(discount AS DOUBLE), 0.75) AS p75, CAST(max(discount) AS DOUBLE) AS "max" FROM sales_extract) UNPIVOT INCLUDE NULLS (v FOR s IN ("count", mean, std, "min", p25, p50, p75, "max"))
UNION ALL SELECT 'profit' AS column_name, s AS statistic, v AS value FROM (SELECT CAST(count(profit) AS DOUBLE) AS "count", avg(CAST(profit AS DOUBLE)) AS mean, stddev_samp(CAST(profit AS DOUBLE)) AS std, CAST(min(profit) AS DOUBLE) AS "min", quantile_cont(CAST(profit AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(profit AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(profit AS DOUBLE), 0.75) AS p75, CAST(max(profit) AS DOUBLE) AS "max" FROM sales_extract) UNPIVOT INCLUDE NULLS (v FOR s IN ("count", mean, std, "min", p25, p50, p75, "max"))
