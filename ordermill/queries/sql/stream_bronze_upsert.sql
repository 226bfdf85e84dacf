-- uses: surviving_deliveries
SELECT d.* EXCLUDE (load_no)
FROM (SELECT *, 0 AS load_no FROM raw_addresses UNION ALL BY NAME SELECT * FROM address_updates) d
JOIN surviving_deliveries s ON s.table_name = 'addresses' AND s.load_no = d.load_no AND s.id IS NOT DISTINCT FROM d.id
