-- uses: deliveries
SELECT table_name, load_no, id, count(*) AS sent_rows, count(DISTINCT content) AS sent_versions
FROM deliveries
GROUP BY ALL
