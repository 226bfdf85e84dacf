-- uses: customer_kpis
SELECT * FROM customer_kpis
