-- uses: stored_ids
WITH sizes AS (
    SELECT o.load_no, o.table_name, accepted, coalesce(sum(stored_rows), 0)::BIGINT AS rows_after,
           coalesce(sum(stored_rows) FILTER (id IS NOT NULL AND last_load = o.load_no AND first_load < last_load), 0)
               AS rows_updated
    FROM load_outcomes o LEFT JOIN stored_ids USING (table_name, load_no)
    GROUP BY o.load_no, o.table_name, accepted
)
SELECT load_no, table_name, CASE WHEN accepted THEN 'merged' ELSE 'refused' END AS outcome,
       rows_updated::BIGINT AS rows_updated,
       rows_after - lag(rows_after) OVER (PARTITION BY table_name ORDER BY load_no) AS rows_inserted, rows_after
FROM sizes
QUALIFY load_no > 0
UNION ALL
SELECT DISTINCT load_no, 'order_details', 'replaced', 0,
       (SELECT count(*) FROM raw_order_details), (SELECT count(*) FROM raw_order_details)
FROM sizes
WHERE load_no > 0
