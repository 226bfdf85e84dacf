-- uses: silver_addresses, dlq_addresses
SELECT 'silver' AS route, * FROM silver_addresses
UNION ALL BY NAME
SELECT 'dlq' AS route, * EXCLUDE (addressline, is_invalid) FROM dlq_addresses
