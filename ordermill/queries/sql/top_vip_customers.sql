-- uses: customer_kpis
SELECT row_number() OVER (ORDER BY total_lifetime_value DESC, customer_id)::INTEGER AS value_rank, *
FROM customer_kpis
WHERE total_lifetime_value IS NOT NULL
  AND customer_id IN (SELECT id FROM silver_customers WHERE lower(customer_type) = 'vip')
QUALIFY value_rank <= 100
