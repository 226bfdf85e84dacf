-- uses: priced_orders
WITH flagged AS (
    SELECT year(order_date)::INTEGER AS order_year, order_type, customer_id, coupon_amount,
           coalesce(revenue, 0) AS amount,
           EXISTS (FROM silver_customers c WHERE c.id = customer_id AND lower(customer_type) = 'vip') AS is_vip
    FROM priced_orders
)
SELECT order_year, order_type, is_vip, count(*) AS order_rows, count(DISTINCT customer_id) AS customer_count,
       sum(amount) AS revenue, sum(coupon_amount)::BIGINT AS coupon_total,
       sum(amount - coupon_amount)::DOUBLE / count(*) AS net_revenue_per_order
FROM flagged
GROUP BY ALL
