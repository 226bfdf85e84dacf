-- uses: priced_orders, value_tiers
SELECT *, coalesce((SELECT arg_max(value_tier, bound) FROM value_tiers WHERE bound <= total_lifetime_value),
                   'Bronze (<$1M)') AS value_tier
FROM (
    SELECT customer_id, count(id) AS total_lifetime_orders, sum(revenue) AS total_lifetime_value,
           sum(coupon_amount)::BIGINT AS total_coupons_received
    FROM priced_orders
    GROUP BY customer_id
)
