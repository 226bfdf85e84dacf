-- uses: raw_to_gold_run
SELECT name AS kpi_table, count(k.kpi_table) AS row_count, sum(order_count)::BIGINT AS order_total,
       sum(revenue) AS revenue_total, sum(coupons)::BIGINT AS coupon_total
FROM (VALUES ('customer_kpis'), ('regional_kpis'), ('product_kpis'), ('monthly_kpis')) AS gold(name)
LEFT JOIN raw_to_gold_run k ON k.kpi_table = name
GROUP BY name
