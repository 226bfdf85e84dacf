-- uses: located_orders, silver_customers
SELECT CASE WHEN is_invalid THEN 'dlq' ELSE 'silver' END AS route,
       o.id, customer_id, address_id, order_type, order_date, dispatch_time, delivery_time,
       (CASE WHEN order_type = 'Metropolitan' AND lower(customer_type) = 'vip' THEN 5 ELSE 0 END)::BIGINT
           AS coupon_amount,
       o.created_on, reject_reasons
FROM located_orders o LEFT JOIN silver_customers c ON c.id = o.customer_id
