-- uses: valid_orders
WITH offers AS (
    SELECT ItemId AS item_id, supplierId AS supplier_id, leadTimeDays AS lead_time_days
    FROM supplier_offers
    WHERE ItemId IS NOT NULL AND leadTimeDays > 0
    QUALIFY row_number() OVER (PARTITION BY ItemId ORDER BY leadTimeDays, supplierId NULLS LAST) = 1
), stocked AS (
    SELECT offers.*, coalesce(sum(onHand), 0)::BIGINT AS on_hand, coalesce(sum(onOrder), 0)::BIGINT AS on_order
    FROM offers LEFT JOIN (SELECT DISTINCT * FROM stock_levels) ON ItemId = item_id
    GROUP BY ALL
), sold AS (
    SELECT ItemId AS item_id, year(ordered_on) AS year_no, dayofyear(ordered_on) AS k, sum(Quantity) AS units
    FROM raw_order_details JOIN (SELECT id, min(order_date) AS ordered_on FROM valid_orders GROUP BY id) ON id = OrderId
    GROUP BY ALL
), years_to_date AS (
    SELECT item_id, k, sum(units) OVER (PARTITION BY item_id, year_no ORDER BY k) AS so_far
    FROM (SELECT DISTINCT item_id, year_no FROM offers LEFT JOIN sold USING (item_id))
    CROSS JOIN range(1, 367) days(k)
    LEFT JOIN sold USING (item_id, year_no, k)
), demand AS (
    SELECT item_id, k, greatest(max(so_far), 0)::BIGINT AS most FROM years_to_date GROUP BY ALL
)
SELECT stocked.*, max(most) FILTER (k = least(lead_time_days::BIGINT + 14, 366)) AS needed_units,
       greatest(needed_units - on_hand - on_order, 0) AS order_units,
       (min(k) FILTER (most > on_hand))::INTEGER AS runs_out_day
FROM stocked JOIN demand USING (item_id)
GROUP BY item_id, supplier_id, lead_time_days, on_hand, on_order
