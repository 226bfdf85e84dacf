-- uses: upsert_orders
WITH bad AS (
    SELECT id, count(*) FILTER (NOT is_after) AS bad_rows_before, count(*) FILTER (is_after) AS bad_rows_after
    FROM (SELECT *, false AS is_after FROM raw_orders UNION ALL SELECT *, true FROM upsert_orders)
    WHERE id IS NOT NULL AND (createdOn <= deliveryDate AND deliveryDate <= deliveredOn) IS NOT TRUE
    GROUP BY id
)
SELECT id,
       CASE WHEN bad_rows_after = 0 THEN 'released' WHEN bad_rows_before = 0 THEN 'newly_quarantined'
            ELSE 'still_quarantined' END AS outcome,
       bad_rows_before, bad_rows_after
FROM bad
