WITH dangling(relation, missing_key) AS (
    SELECT 'order_customer', customerId FROM raw_orders ANTI JOIN raw_customers c ON c.id = customerId
    UNION ALL SELECT 'order_address', addressId FROM raw_orders ANTI JOIN raw_addresses a ON a.id = addressId
    UNION ALL SELECT 'line_order', OrderId FROM raw_order_details ANTI JOIN raw_orders ON id = OrderId
    UNION ALL SELECT 'line_item', ItemId FROM raw_order_details ANTI JOIN raw_items ON id = ItemId
    UNION ALL SELECT 'order_lines', id FROM raw_orders ANTI JOIN raw_order_details ON id = OrderId
)
SELECT relation, missing_key, count(*) AS row_count FROM dangling GROUP BY ALL
