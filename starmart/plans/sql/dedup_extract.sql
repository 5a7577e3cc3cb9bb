-- The first line of every group of lines equal in the eleven data columns.
SELECT row_pos, order_number, customer_name, category, sub_category, city, order_date, region,
       sales, discount, profit, state, extract_file, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_number, customer_name, category, sub_category, city, order_date,
                     region, sales, discount, profit, state ORDER BY row_pos) AS rn
      FROM sales_extract)
WHERE rn = 1
