-- uses: silver_items, upserted_items
WITH old_prices AS (
    SELECT id, max(price) AS old_price FROM silver_items GROUP BY id
), new_prices AS (
    SELECT id, max(try_cast(price::VARCHAR AS DECIMAL(10, 2))) AS new_price FROM upserted_items GROUP BY id
), sold AS (
    SELECT ItemId AS id, sum(Quantity) AS quantity FROM raw_order_details GROUP BY ItemId
)
SELECT id AS item_id, old_price, new_price, coalesce(quantity, 0)::BIGINT AS units,
       (units * (coalesce(new_price, 0) - coalesce(old_price, 0)))::DECIMAL(38, 2) AS revenue_change
FROM new_prices LEFT JOIN old_prices USING (id) LEFT JOIN sold USING (id)
WHERE id IS NOT NULL AND old_price IS DISTINCT FROM new_price
