SELECT * FROM raw_customers WHERE type = 'affiliate'
