-- uses: items_bought_together
WITH RECURSIVE limits AS (
    SELECT count(DISTINCT order_id) AS baskets, greatest(10, count(DISTINCT order_id) / 1000) AS enough FROM purchases
), holders AS (
    SELECT item_id, list(order_id) AS orders FROM purchases GROUP BY item_id
), item_sets(items, orders) AS (
    SELECT [item_id], orders FROM holders WHERE len(orders) >= (SELECT enough FROM limits)
    UNION ALL
    SELECT items || [item_id], list_intersect(s.orders, h.orders) AS shared
    FROM item_sets s JOIN items_bought_together ON item_a = items[-1] JOIN holders h ON item_id = item_b
    WHERE len(shared) >= (SELECT enough FROM limits)
)
SELECT array_to_string(items, ',') AS item_ids, len(items)::INTEGER AS set_size, len(orders) AS basket_count,
       len(orders) / (SELECT baskets FROM limits) AS support
FROM item_sets
