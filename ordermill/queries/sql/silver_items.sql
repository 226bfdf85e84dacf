SELECT id, Descriptions AS item_name, Codes AS description, try_cast(price::VARCHAR AS DECIMAL(10, 2)) AS price
FROM raw_items
