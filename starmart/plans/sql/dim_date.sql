-- Calendar attributes of every distinct stored order date.
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date,
  CAST(isodow(d) AS BIGINT) AS day_of_week, CAST(day(d) AS BIGINT) AS day_of_month,
  CAST(dayofyear(d) AS BIGINT) AS day_of_year, strftime(d, '%A') AS day_name,
  strftime(d, '%a') AS day_abbrev, CAST(CASE WHEN isodow(d) <= 5 THEN 1 ELSE 0 END AS TINYINT) AS weekday_flag,
  CAST(weekofyear(d) AS BIGINT) AS week_of_year, CAST(weekofyear(d) AS BIGINT) AS week_overall,
  CAST(d - (isodow(d) - 1) * INTERVAL 1 DAY AS DATE) AS week_begin,
  CAST(month(d) AS BIGINT) AS month, CAST(month(d) AS BIGINT) AS month_overall,
  strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_abbrev,
  CAST(quarter(d) AS BIGINT) AS quarter, CAST(year(d) AS BIGINT) AS year
FROM (SELECT DISTINCT order_date AS d FROM store_order WHERE order_date IS NOT NULL)
