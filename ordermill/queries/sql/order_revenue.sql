-- uses: consolidated_lines, silver_items
SELECT order_id, sum(quantity * price)::DECIMAL(38, 2) AS order_revenue
FROM consolidated_lines JOIN silver_items ON id = item_id
GROUP BY order_id
