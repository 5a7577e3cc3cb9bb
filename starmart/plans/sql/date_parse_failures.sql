-- Extract lines whose order date is missing or unreadable.
SELECT row_pos, extract_file, order_date, CASE WHEN order_date IS NULL THEN 'null' ELSE 'unparseable' END AS reason
FROM sales_extract WHERE (CASE WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_cast(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 3) || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '/', 2), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}-\d{1,2}-\d{4}$') THEN try_cast(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 3) || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '-', 2), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END) IS NULL
