-- uses: silver_addresses, dlq_addresses, silver_items, consolidated_lines, silver_orders, dlq_orders
SELECT 'addresses' AS dataset, (SELECT count(*) FROM raw_addresses) AS rows_in,
       (SELECT count(*) FROM silver_addresses) AS rows_silver, (SELECT count(*) FROM dlq_addresses) AS rows_quarantined
UNION ALL SELECT 'customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM silver_customers), 0
UNION ALL SELECT 'items', (SELECT count(*) FROM raw_items), (SELECT count(*) FROM silver_items), 0
UNION ALL SELECT 'order_details', (SELECT count(*) FROM raw_order_details), (SELECT count(*) FROM consolidated_lines), 0
UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM silver_orders),
                 (SELECT count(*) FROM dlq_orders)
