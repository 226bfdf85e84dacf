-- uses: shipments
SELECT state, count(id) AS total_orders_shipped,
       ((20 * sum(delivery_days) + count(*)) // (2 * count(*)))::DOUBLE / 10 AS avg_delivery_time_days
FROM shipments
GROUP BY state
