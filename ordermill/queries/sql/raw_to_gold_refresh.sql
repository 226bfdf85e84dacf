-- uses: upserted_customers as raw_customers, stream_bronze_upsert as raw_addresses
-- uses: upserted_items as raw_items, upsert_orders as raw_orders, raw_to_gold_run
SELECT * FROM raw_to_gold_run
