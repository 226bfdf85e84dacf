-- uses: valid_orders
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date)) AS cohort,
           count(*) OVER (PARTITION BY date_trunc('month', min(order_date))) AS cohort_size
    FROM valid_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM valid_orders JOIN cohorts USING (customer_id)
GROUP BY 1, 2, 4
