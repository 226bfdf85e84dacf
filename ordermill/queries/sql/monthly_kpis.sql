-- uses: priced_orders
SELECT strftime(order_date, '%Y-%m') AS order_month, count(id) AS total_monthly_orders,
       sum(revenue) AS total_monthly_revenue, sum(coupon_amount)::BIGINT AS total_monthly_coupons_issued
FROM priced_orders
GROUP BY 1
