-- uses: priced_orders, value_tiers
WITH running AS (
    SELECT customer_id, order_date, sum(coalesce(revenue, 0)) OVER so_far AS running_value,
           count(*) OVER so_far AS orders_so_far
    FROM priced_orders
    WHERE customer_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT customer_id, value_tier, order_date AS reached_on, running_value, orders_so_far
FROM running JOIN value_tiers ON running_value >= bound
QUALIFY row_number() OVER (PARTITION BY customer_id, value_tier ORDER BY order_date) = 1
