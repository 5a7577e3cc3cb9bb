-- Non-null counts of every other data column per category.
SELECT category, count(order_number) AS order_number, count(customer_name) AS customer_name, count(sub_category) AS sub_category, count(city) AS city, count(order_date) AS order_date, count(region) AS region, count(sales) AS sales, count(discount) AS discount, count(profit) AS profit, count(state) AS state
FROM sales_extract WHERE category IS NOT NULL GROUP BY category
