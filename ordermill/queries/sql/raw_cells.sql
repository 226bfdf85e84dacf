-- Every value of the five raw datasets as text. The columns of an empty dataset have one row with a null `is_cell`.
WITH headers(table_name, names) AS (
    VALUES ('customers', ['id', 'type', 'status', 'CreatedOn']),
           ('addresses', ['id', 'addressline', 'city', 'state', 'country', 'createdOn']),
           ('items', ['id', 'Descriptions', 'Codes', 'price']),
           ('orders', ['id', 'customerId', 'addressId', 'createdOn', 'deliveryDate', 'deliveredOn']),
           ('order_details', ['OrderId', 'ItemId', 'Quantity'])
), records(table_name, is_cell, cells) AS (
    SELECT 'customers', true, [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_customers
    UNION ALL SELECT 'addresses', true, [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_addresses
    UNION ALL SELECT 'items', true, [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_items
    UNION ALL SELECT 'orders', true, [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_orders
    UNION ALL SELECT 'order_details', true, [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_order_details
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS column_no, is_cell,
       unnest(cells) AS cell
FROM headers LEFT JOIN records USING (table_name)
