-- uses: conform_orders
SELECT * FROM conform_orders WHERE NOT is_invalid
