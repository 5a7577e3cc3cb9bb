-- (city, region) pairs seen with several states.
SELECT city, region, count(DISTINCT coalesce(state, chr(0) || 'null')) AS states, count(*) AS lines
FROM sales_extract GROUP BY city, region HAVING count(DISTINCT coalesce(state, chr(0) || 'null')) > 1
