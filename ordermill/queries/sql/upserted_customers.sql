-- uses: surviving_deliveries
SELECT d.id, type, status, CreatedOn
FROM (SELECT *, 0 AS load_no FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_updates) d
JOIN surviving_deliveries s ON s.table_name = 'customers' AND s.load_no = d.load_no AND s.id IS NOT DISTINCT FROM d.id
