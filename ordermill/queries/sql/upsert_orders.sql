-- uses: surviving_deliveries
SELECT d.* EXCLUDE (load_no)
FROM (SELECT *, 0 AS load_no FROM raw_orders UNION ALL BY NAME SELECT * FROM order_updates) d
JOIN surviving_deliveries s ON s.table_name = 'orders' AND s.load_no = d.load_no AND s.id IS NOT DISTINCT FROM d.id
