-- uses: valid_orders, order_revenue
SELECT order_id, created_on, line_count, r.order_revenue
FROM (SELECT id AS order_id, min(created_on) AS created_on FROM valid_orders GROUP BY id)
JOIN (SELECT OrderId AS order_id, count(*) AS line_count FROM raw_order_details GROUP BY OrderId) USING (order_id)
LEFT JOIN order_revenue r USING (order_id)
