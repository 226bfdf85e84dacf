-- uses: consolidated_lines, silver_items
SELECT id, item_name, sum(quantity)::BIGINT AS total_units_sold,
       sum(quantity * price)::DECIMAL(38, 2) AS total_item_revenue,
       count(DISTINCT order_id) AS unique_orders_containing_item
FROM consolidated_lines JOIN silver_items ON id = item_id
GROUP BY id, item_name
