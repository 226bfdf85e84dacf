-- Every order with the city that it ships to and its order type.
-- uses: conform_orders, valid_addresses, capitals
SELECT o.*, a.city, CASE WHEN lower(a.city) IN (FROM capitals) THEN 'Metropolitan' ELSE 'Regional' END AS order_type
FROM conform_orders o LEFT JOIN valid_addresses a ON a.id = o.address_id
