-- uses: silver_orders, order_revenue
SELECT o.*, r.order_revenue AS revenue FROM silver_orders o LEFT JOIN order_revenue r ON r.order_id = o.id
