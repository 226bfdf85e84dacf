-- uses: valid_orders
WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM valid_orders WHERE customer_id IS NOT NULL)
)
SELECT customer_id, count(*) AS order_days, max(order_date) AS last_order_date, max(gap)::INTEGER AS longest_gap_days,
       (max(max(order_date)) OVER () - max(order_date))::INTEGER AS days_silent
FROM gaps
GROUP BY customer_id
QUALIFY order_days >= 4 AND days_silent > longest_gap_days
