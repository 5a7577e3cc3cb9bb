-- One row per distinct line after members are spelled one way, gaps filled and dates read.
WITH tidy AS (
  SELECT row_pos, order_number, order_date, sales, discount, profit,
    nfc_normalize(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) AS customer_name,
    nfc_normalize(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category,
    nfc_normalize(regexp_replace(sub_category, '^\s+|\s+$', '', 'g')) AS sub_category,
    nfc_normalize(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city,
    nfc_normalize(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state,
    nfc_normalize(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region,
    regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS d
  FROM sales_extract),
long AS (UNPIVOT (SELECT customer_name, category, sub_category, city, state, region FROM tidy)
         ON customer_name, category, sub_category, city, state, region INTO NAME col VALUE val),
best AS (
  SELECT col, lower(val) AS folded, val FROM long GROUP BY col, lower(val), val
  QUALIFY row_number() OVER (PARTITION BY col, lower(val) ORDER BY count(*) DESC, val) = 1),
spelled AS (
  SELECT row_pos, order_number, order_date, sales, discount, profit, d,
    n.val AS customer_name, a.val AS category, s.val AS sub_category, c.val AS city, t.val AS state, r.val AS region
  FROM tidy
  LEFT JOIN best n ON n.col = 'customer_name' AND n.folded = lower(customer_name)
  LEFT JOIN best a ON a.col = 'category' AND a.folded = lower(category)
  LEFT JOIN best s ON s.col = 'sub_category' AND s.folded = lower(sub_category)
  LEFT JOIN best c ON c.col = 'city' AND c.folded = lower(city)
  LEFT JOIN best t ON t.col = 'state' AND t.folded = lower(state)
  LEFT JOIN best r ON r.col = 'region' AND r.folded = lower(region)),
filled AS (
  SELECT row_pos, order_number, order_date, sales, discount, profit, customer_name, sub_category, city,
    coalesce(category, (SELECT min(x.category) FROM spelled x WHERE x.sub_category = y.sub_category
                        HAVING count(DISTINCT x.category) = 1)) AS category,
    coalesce(state, (SELECT min(x.state) FROM spelled x WHERE x.city = y.city AND x.region = y.region
                     HAVING count(DISTINCT x.state) = 1)) AS state,
    coalesce(region, (SELECT min(x.region) FROM spelled x WHERE x.city = y.city AND x.state = y.state
                      HAVING count(DISTINCT x.region) = 1)) AS region,
    CASE WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}')
           THEN try_cast(split_part(d, '/', 3) || '-' || lpad(split_part(d, '/', 1), 2, '0') || '-' || lpad(split_part(d, '/', 2), 2, '0') AS DATE)
         WHEN regexp_full_match(d, '\d{1,2}-\d{1,2}-\d{4}')
           THEN try_cast(split_part(d, '-', 3) || '-' || lpad(split_part(d, '-', 1), 2, '0') || '-' || lpad(split_part(d, '-', 2), 2, '0') AS DATE)
         WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_cast(d AS DATE) END AS order_day
  FROM spelled y)
SELECT row_pos, order_number, customer_name, category, sub_category, city, order_date, order_day, region, sales, discount, profit, state
FROM filled
QUALIFY row_number() OVER (
  PARTITION BY order_number, customer_name, category, sub_category, city, state, region, order_day,
               CASE WHEN order_day IS NULL THEN order_date END, sales, discount, profit ORDER BY row_pos) = 1
