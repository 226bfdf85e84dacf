-- uses: customer_kpis
WITH tiers AS (
    SELECT value_tier, count(customer_id) AS customer_count, sum(total_lifetime_orders)::BIGINT AS order_count,
           coalesce(sum(total_lifetime_value), 0) AS revenue, sum(total_coupons_received)::BIGINT AS coupon_total
    FROM customer_kpis
    GROUP BY value_tier
)
SELECT *, revenue::DOUBLE / nullif((sum(revenue) OVER ())::DOUBLE, 0) AS revenue_share FROM tiers
