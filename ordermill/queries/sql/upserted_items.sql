-- uses: surviving_deliveries
SELECT d.* EXCLUDE (load_no)
FROM (SELECT *, 0 AS load_no FROM raw_items UNION ALL BY NAME SELECT * FROM item_updates) d
JOIN surviving_deliveries s ON s.table_name = 'items' AND s.load_no = d.load_no AND s.id IS NOT DISTINCT FROM d.id
