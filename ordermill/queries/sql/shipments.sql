-- Every pair of a silver order and a silver address.
-- uses: silver_orders, valid_addresses
SELECT o.*, a.state, date_diff('day', dispatch_time::DATE, delivery_time::DATE)::INTEGER AS delivery_days,
       date_diff('microsecond', dispatch_time, delivery_time) / 3600e6 AS delivery_hours
FROM silver_orders o JOIN valid_addresses a ON a.id = o.address_id
