-- uses: cleaned_addresses, valid_orders, order_revenue, silver_customers, capitals
WITH blocked AS (
    SELECT id AS address_id, bool_or(lower(city) IN (FROM capitals)) AS in_capital
    FROM cleaned_addresses
    GROUP BY id
    HAVING bool_and(reject_reasons <> '')
), vips AS (
    SELECT id FROM silver_customers WHERE lower(customer_type) = 'vip'
)
SELECT address_id, count(*) AS order_count, max(order_date) AS last_order_date,
       coalesce(sum(order_revenue), 0) AS revenue,
       5 * count(CASE WHEN in_capital AND customer_id IN (FROM vips) THEN 1 END) AS coupons_withheld
FROM valid_orders JOIN blocked USING (address_id) LEFT JOIN order_revenue ON order_id = id
GROUP BY address_id
