-- uses: silver_orders, consolidated_lines, silver_items
SELECT strftime(order_date, '%Y-%m') AS order_month, order_date, order_id, customer_id, order_type,
       (SELECT min(a.state) FROM valid_addresses a WHERE a.id = address_id) AS state,
       item_id, item_name, quantity, price, (quantity * price)::DECIMAL(38, 2) AS line_revenue
FROM silver_orders o JOIN consolidated_lines ON order_id = o.id JOIN silver_items i ON i.id = item_id
