-- uses: shipments
WITH usual AS (
    SELECT state, list(delivery_days ORDER BY delivery_days)[(count(*) + 1) // 2] AS usual_days
    FROM shipments
    WHERE state <> ''
    GROUP BY state
), monthly AS (
    SELECT state, strftime(dispatch_time, '%Y-%m') AS dispatch_month, count(*) AS shipments,
           list(delivery_days ORDER BY delivery_days)[(count(*) + 1) // 2] AS median_days,
           list(delivery_days ORDER BY delivery_days)[(9 * count(*) + 9) // 10] AS p90_days
    FROM shipments
    GROUP BY 1, 2
)
SELECT *, shipments >= 5 AND median_days > 1.5 * usual_days AS is_bottleneck FROM monthly JOIN usual USING (state)
