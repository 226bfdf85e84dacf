-- The rows and keys of the bronze tables after all loads.
-- uses: upserted_customers as raw_customers, stream_bronze_upsert as raw_addresses
-- uses: upserted_items as raw_items, upsert_orders as raw_orders, bronze_first_load
SELECT * FROM bronze_first_load
