-- After each load: how many rows each id has in bronze, and the loads that brought it and last changed it.
-- uses: load_outcomes
SELECT o.table_name, o.load_no, s.id, min(s.load_no) AS first_load, max(s.load_no) AS last_load,
       (CASE WHEN s.id IS NULL THEN sum(sent_rows) ELSE arg_min(sent_rows, s.load_no) END)::BIGINT AS stored_rows
FROM load_outcomes o JOIN sent_ids s ON s.table_name = o.table_name AND list_contains(accepted_loads, s.load_no)
GROUP BY o.table_name, o.load_no, s.id
