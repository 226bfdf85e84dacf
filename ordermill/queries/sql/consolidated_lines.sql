-- The silver order details without their surrogate id.
SELECT OrderId AS order_id, ItemId AS item_id, sum(Quantity)::BIGINT AS quantity FROM raw_order_details GROUP BY 1, 2
