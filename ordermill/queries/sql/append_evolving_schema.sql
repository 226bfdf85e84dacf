SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_updates
