-- uses: stored_ids
SELECT table_name, load_no, id, sent_rows, sent_versions, stored_rows
FROM sent_ids JOIN stored_ids USING (table_name, load_no, id)
WHERE sent_rows > 1 AND first_load < load_no
