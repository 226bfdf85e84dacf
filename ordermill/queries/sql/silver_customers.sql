SELECT id, type AS customer_kind,
       CASE WHEN lower(type) LIKE '%affiliate%' THEN 'regular' ELSE status END AS customer_type,
       CreatedOn AS created_on
FROM raw_customers
