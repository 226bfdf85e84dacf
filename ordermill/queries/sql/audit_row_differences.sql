-- uses: surviving_deliveries
WITH in_source AS (
    SELECT table_name, id, list(content ORDER BY content) AS sent
    FROM (SELECT * FROM deliveries QUALIFY load_no = max(load_no) OVER (PARTITION BY table_name, id))
    WHERE id IS NOT NULL
    GROUP BY ALL
), in_bronze AS (
    SELECT table_name, id, list(content ORDER BY content) AS kept
    FROM deliveries JOIN surviving_deliveries USING (table_name, load_no, id)
    GROUP BY ALL
)
SELECT table_name, id,
       CASE WHEN kept IS NULL THEN 'missing'
            WHEN list_has_all(sent, kept) AND list_has_all(kept, sent) THEN 'copies' ELSE 'stale' END AS finding,
       len(sent) AS source_rows, coalesce(len(kept), 0) AS bronze_rows
FROM in_source LEFT JOIN in_bronze USING (table_name, id)
WHERE sent IS DISTINCT FROM kept
