SELECT id,
       CASE WHEN createdOn IS NULL OR (deliveredOn IS NOT NULL AND deliveryDate IS NULL)
                 OR deliveryDate < createdOn OR deliveredOn < deliveryDate THEN 'inconsistent'
            WHEN deliveredOn IS NOT NULL THEN 'delivered'
            WHEN deliveryDate IS NOT NULL THEN 'in_transit' ELSE 'awaiting_dispatch' END AS order_status,
       load_no, createdOn AS created_on, deliveryDate AS dispatch_time, deliveredOn AS delivery_time,
       count(*) OVER (PARTITION BY id) AS versions_seen
FROM (SELECT *, 0 AS load_no FROM raw_orders UNION ALL BY NAME SELECT * FROM order_updates)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY load_no DESC, deliveredOn DESC NULLS LAST, deliveryDate DESC NULLS LAST, createdOn DESC NULLS LAST) = 1
