-- uses: customer_kpis, regional_kpis, product_kpis, monthly_kpis
SELECT 'customer_kpis' AS kpi_table, customer_id::VARCHAR AS group_key, value_tier AS label,
       total_lifetime_orders AS order_count, total_lifetime_value AS revenue, total_coupons_received AS coupons,
       NULL::BIGINT AS units, NULL::DOUBLE AS avg_delivery_days
FROM customer_kpis
UNION ALL
SELECT 'regional_kpis', state, NULL, total_orders_shipped, NULL, NULL, NULL, avg_delivery_time_days FROM regional_kpis
UNION ALL
SELECT 'product_kpis', id::VARCHAR, item_name, unique_orders_containing_item, total_item_revenue, NULL,
       total_units_sold, NULL
FROM product_kpis
UNION ALL
SELECT 'monthly_kpis', order_month, NULL, total_monthly_orders, total_monthly_revenue, total_monthly_coupons_issued,
       NULL, NULL
FROM monthly_kpis
