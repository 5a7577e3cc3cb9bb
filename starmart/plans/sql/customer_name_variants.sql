-- Names spelled several ways differing only in case, form or spaces.
SELECT folded_name, count(DISTINCT customer_name) AS spellings, count(*) AS lines FROM (
  SELECT customer_name, lower(nfc_normalize(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'))) AS folded_name
  FROM sales_extract WHERE customer_name IS NOT NULL)
GROUP BY folded_name HAVING count(DISTINCT customer_name) >= 2
