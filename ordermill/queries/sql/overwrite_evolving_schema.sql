SELECT 'widened' AS table_name, * FROM customer_updates
UNION ALL BY NAME
SELECT 'narrowed' AS table_name, * FROM raw_customers
