-- Every row ever sent for a table with an id, with its bronze columns as one text.
SELECT 'customers' AS table_name, 0 AS load_no, id, (type, status, CreatedOn)::VARCHAR AS content FROM raw_customers
UNION ALL SELECT 'customers', load_no, id, (type, status, CreatedOn)::VARCHAR FROM customer_updates
UNION ALL SELECT 'addresses', 0, id, (addressline, city, state, country, createdOn)::VARCHAR FROM raw_addresses
UNION ALL SELECT 'addresses', load_no, id, (addressline, city, state, country, createdOn)::VARCHAR FROM address_updates
UNION ALL SELECT 'items', 0, id, (Descriptions, Codes, price)::VARCHAR FROM raw_items
UNION ALL SELECT 'items', load_no, id, (Descriptions, Codes, price)::VARCHAR FROM item_updates
UNION ALL SELECT 'orders', 0, id, (customerId, addressId, createdOn, deliveryDate, deliveredOn)::VARCHAR FROM raw_orders
UNION ALL SELECT 'orders', load_no, id, (customerId, addressId, createdOn, deliveryDate, deliveredOn)::VARCHAR
          FROM order_updates
