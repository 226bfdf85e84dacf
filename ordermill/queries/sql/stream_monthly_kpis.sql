-- uses: upsert_orders as raw_orders, monthly_kpis
SELECT * FROM monthly_kpis
