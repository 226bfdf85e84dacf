-- uses: valid_orders
WITH sold AS (
    SELECT ItemId AS item_id, first_day, sum(Quantity) AS quantity
    FROM raw_order_details
    JOIN (SELECT id, date_trunc('month', min(order_date)) AS first_day FROM valid_orders GROUP BY id) ON id = OrderId
    WHERE ItemId IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT item_id,
           unnest(generate_series(min(first_day), (SELECT max(first_day) FROM sold), INTERVAL 1 MONTH)) AS first_day
    FROM sold
    GROUP BY item_id
)
SELECT item_id, strftime(first_day, '%Y-%m') AS order_month, coalesce(quantity, 0)::BIGINT AS units,
       (sum(units) OVER (series ROWS 2 PRECEDING))::BIGINT AS units_3m, lag(units, 12) OVER series AS units_year_ago
FROM calendar LEFT JOIN sold USING (item_id, first_day)
WINDOW series AS (PARTITION BY item_id ORDER BY first_day)
