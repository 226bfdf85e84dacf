-- The audit log without its timestamps.
-- uses: stored_ids
WITH in_source AS (
    SELECT o.table_name, o.load_no,
           CASE WHEN id IS NULL THEN sum(sent_rows) ELSE arg_max(sent_rows, s.load_no) END AS source_rows
    FROM load_outcomes o JOIN sent_ids s ON s.table_name = o.table_name AND s.load_no <= o.load_no
    GROUP BY o.table_name, o.load_no, id
), counts AS (
    SELECT load_no, upper(table_name[1]) || table_name[2:] AS table_name,
           coalesce(sum(source_rows), 0)::BIGINT AS source_count, coalesce(sum(stored_rows), 0)::BIGINT AS target_count
    FROM (FROM load_outcomes UNION ALL BY NAME FROM in_source UNION ALL BY NAME FROM stored_ids)
    GROUP BY 1, 2
    UNION
    SELECT load_no, 'Order Details', (SELECT count(*) FROM raw_order_details), (SELECT count(*) FROM raw_order_details)
    FROM load_outcomes
)
SELECT *, source_count - target_count AS difference,
       CASE sign(source_count - target_count) WHEN 0 THEN 'SUCCESS (100% Match)' WHEN 1 THEN 'WARNING (Data Loss)'
            ELSE 'WARNING (Data Duplication)' END AS status
FROM counts
