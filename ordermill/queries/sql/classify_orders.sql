-- uses: located_orders
SELECT id, city, order_type FROM located_orders
