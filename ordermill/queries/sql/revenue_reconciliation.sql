-- uses: order_revenue, silver_orders
WITH seen AS (
    SELECT r.order_revenue AS revenue, (SELECT count(*) FROM silver_orders WHERE id = order_id) AS silver_rows,
           EXISTS (FROM raw_orders WHERE id = order_id) AS is_known
    FROM order_revenue r
), buckets(bucket, order_count, revenue) AS (
    SELECT 'counted', count(*), sum(revenue) FROM seen WHERE silver_rows > 0
    UNION ALL SELECT 'quarantined', count(*), sum(revenue) FROM seen WHERE silver_rows = 0 AND is_known
    UNION ALL SELECT 'unknown_order', count(*), sum(revenue) FROM seen WHERE NOT is_known
    UNION ALL SELECT 'counted_again', count(*), sum(revenue * (silver_rows - 1)) FROM seen WHERE silver_rows > 1
)
SELECT bucket, order_count, coalesce(revenue, 0)::DECIMAL(38, 2) AS revenue FROM buckets
