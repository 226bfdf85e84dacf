-- uses: conform_orders
SELECT order_date, count(*) AS order_count, count(*) FILTER (NOT is_invalid) AS valid_count
FROM (SELECT DISTINCT * FROM conform_orders WHERE order_date IS NOT NULL)
GROUP BY order_date
