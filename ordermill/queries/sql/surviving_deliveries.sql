-- One row for each time that a load's rows for an id are in bronze at the end.
-- uses: stored_ids
SELECT table_name, last_load AS load_no, id,
       unnest(range(CASE WHEN last_load = first_load THEN 1 ELSE stored_rows END)) AS copy_no
FROM stored_ids s
WHERE id IS NOT NULL AND s.load_no = (SELECT max(load_no) FROM load_outcomes)
UNION ALL
SELECT table_name, load_no, NULL, 0 FROM load_outcomes WHERE accepted
