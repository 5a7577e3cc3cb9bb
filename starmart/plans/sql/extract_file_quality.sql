-- Feed-quality counts per landed extract file.
WITH l AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_cast(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 3) || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 2), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}-\d{1,2}-\d{4}$') THEN try_cast(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 3) || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 2), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS d,
  row_number() OVER (PARTITION BY order_number, customer_name, category, sub_category, city, order_date, region, sales, discount, profit, state ORDER BY row_pos) AS rn FROM sales_extract)
SELECT extract_file, min(loaded_at) AS loaded_at, count(*) AS lines,
  count(*) FILTER (WHERE rn > 1) AS repeated_lines, count(*) FILTER (WHERE d IS NULL) AS bad_dates,
  count(*) FILTER (WHERE sales IS NULL OR discount IS NULL OR profit IS NULL) AS null_measures,
  count(*) FILTER (WHERE d IS NOT NULL AND epoch(loaded_at) - epoch(CAST(d AS TIMESTAMP)) > 30 * 86400) AS late_lines
FROM l GROUP BY extract_file
