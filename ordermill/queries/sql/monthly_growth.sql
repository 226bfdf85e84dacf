-- uses: monthly_kpis
WITH calendar AS (
    SELECT strftime(unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)), '%Y-%m') AS order_month
    FROM (SELECT (order_month || '-01')::DATE AS first_day FROM monthly_kpis)
), filled AS (
    SELECT order_month, coalesce(total_monthly_orders, 0) AS order_count, coalesce(total_monthly_revenue, 0) AS revenue
    FROM calendar LEFT JOIN monthly_kpis USING (order_month)
)
SELECT *, sum(revenue) OVER w AS cumulative_revenue,
       (order_count - lag(order_count) OVER w) / nullif(lag(order_count) OVER w, 0) AS order_growth,
       (revenue - lag(revenue) OVER w)::DOUBLE / nullif(lag(revenue) OVER w, 0)::DOUBLE AS revenue_growth,
       (revenue - lag(revenue, 12) OVER w)::DOUBLE / nullif(lag(revenue, 12) OVER w, 0)::DOUBLE AS revenue_growth_yoy
FROM filled
WINDOW w AS (ORDER BY order_month)
