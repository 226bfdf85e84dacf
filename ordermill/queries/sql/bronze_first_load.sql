SELECT 'customers' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys,
       count(*) - count(id) AS null_key_rows
FROM raw_customers
UNION ALL SELECT 'addresses', count(*), count(DISTINCT id), count(*) - count(id) FROM raw_addresses
UNION ALL SELECT 'items', count(*), count(DISTINCT id), count(*) - count(id) FROM raw_items
UNION ALL SELECT 'orders', count(*), count(DISTINCT id), count(*) - count(id) FROM raw_orders
UNION ALL SELECT 'order_details', count(*),
                 count(DISTINCT (OrderId, ItemId)) FILTER (OrderId IS NOT NULL AND ItemId IS NOT NULL),
                 count(*) FILTER (OrderId IS NULL OR ItemId IS NULL)
          FROM raw_order_details
