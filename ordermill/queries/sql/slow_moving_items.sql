-- uses: valid_orders, consolidated_lines
WITH sales AS (
    SELECT item_id, max(order_date) AS last_sold_on, count(DISTINCT order_id) AS orders
    FROM consolidated_lines JOIN valid_orders ON id = order_id
    WHERE quantity > 0
    GROUP BY item_id
), aged AS (
    SELECT item_id, last_sold_on, ((SELECT max(order_date) FROM valid_orders) - last_sold_on)::INTEGER AS days_idle,
           coalesce(orders, 0) AS order_count
    FROM (SELECT DISTINCT id AS item_id FROM raw_items WHERE id IS NOT NULL) LEFT JOIN sales USING (item_id)
)
SELECT * FROM aged WHERE days_idle IS NULL OR days_idle > 180
