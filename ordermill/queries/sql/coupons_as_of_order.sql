-- uses: customer_status_history, stream_bronze_upsert as raw_addresses, upsert_orders as raw_orders
-- uses: valid_orders, valid_addresses, capitals
WITH vip_periods AS (
    SELECT customer_id, DATE '2025-01-01' + 14 * to_load AS until,
           CASE WHEN from_load > min(from_load) OVER (PARTITION BY customer_id)
                THEN DATE '2025-01-01' + 14 * from_load END AS since
    FROM customer_status_history
    QUALIFY lower(customer_type) = 'vip'
), judged AS (
    SELECT *,
           EXISTS (FROM valid_addresses a WHERE a.id = address_id AND lower(city) IN (FROM capitals)) AS metropolitan,
           EXISTS (FROM vip_periods p WHERE p.customer_id = o.customer_id
                   AND coalesce(since <= order_date, true) AND coalesce(order_date < until, true)) AS was_vip,
           EXISTS (FROM vip_periods p WHERE p.customer_id = o.customer_id AND until IS NULL) AS is_vip
    FROM valid_orders o
)
SELECT id, customer_id, order_date, if(metropolitan, 'Metropolitan', 'Regional') AS order_type,
       if(metropolitan AND was_vip, 5, 0)::BIGINT AS coupon_as_ordered,
       if(metropolitan AND is_vip, 5, 0)::BIGINT AS coupon_now
FROM judged
