-- uses: stored_ids
WITH loads AS (
    SELECT load_no, row_number() OVER (ORDER BY load_no) AS step, lead(load_no) OVER (ORDER BY load_no) AS next_load
    FROM load_outcomes
    WHERE table_name = 'customers'
), held AS (
    SELECT DISTINCT s.id, type, status, loads.*
    FROM stored_ids s
    JOIN loads USING (load_no)
    JOIN (SELECT *, 0 AS load_no FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_updates) d
        ON d.id = s.id AND d.load_no = s.last_load
    WHERE table_name = 'customers'
), runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY id, type, status ORDER BY step) AS run FROM held
)
SELECT id AS customer_id, type, status,
       CASE WHEN lower(type) LIKE '%affiliate%' THEN 'regular' ELSE status END AS customer_type,
       min(load_no) AS from_load, last(next_load ORDER BY step) AS to_load
FROM runs
GROUP BY id, type, status, run
