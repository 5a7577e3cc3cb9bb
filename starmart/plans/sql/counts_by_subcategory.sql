-- Non-null counts of every other data column per subcategory name.
SELECT sub_category, count(order_number) AS order_number, count(customer_name) AS customer_name, count(category) AS category, count(city) AS city, count(order_date) AS order_date, count(region) AS region, count(sales) AS sales, count(discount) AS discount, count(profit) AS profit, count(state) AS state
FROM sales_extract WHERE sub_category IS NOT NULL GROUP BY sub_category
