-- uses: valid_orders
WITH aged AS (
    SELECT id, ((SELECT max(order_date) FROM valid_orders) - min(order_date)) // 14 AS fortnight
    FROM valid_orders
    GROUP BY id
), sold AS (
    SELECT ItemId AS item_id, sum(Quantity)::BIGINT AS units
    FROM raw_order_details JOIN aged ON id = OrderId
    WHERE ItemId IS NOT NULL AND fortnight < 26
    GROUP BY ItemId, fortnight
    HAVING units > 0
)
-- To cover 90% of 26 fortnights, stock may run out in the two busiest only.
SELECT item_id, count(*) AS selling_periods, sum(units)::BIGINT AS total_units, max(units) AS peak_units,
       coalesce(list(units ORDER BY units DESC)[3], 0) AS reorder_point
FROM sold
GROUP BY item_id
