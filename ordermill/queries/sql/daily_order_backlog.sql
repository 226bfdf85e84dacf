-- uses: valid_orders
WITH spans AS (
    SELECT order_date, dispatch_time::DATE AS dispatch_date, delivery_time::DATE AS delivery_date FROM valid_orders
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(delivery_date), INTERVAL 1 DAY))::DATE AS backlog_date FROM spans
)
SELECT backlog_date,
       count(*) FILTER (order_date = backlog_date) AS created,
       count(*) FILTER (dispatch_date = backlog_date) AS dispatched,
       count(*) FILTER (delivery_date = backlog_date) AS delivered,
       count(*) FILTER (dispatch_date > backlog_date) AS awaiting_dispatch,
       count(*) FILTER (dispatch_date <= backlog_date AND delivery_date > backlog_date) AS in_transit
FROM calendar LEFT JOIN spans ON backlog_date BETWEEN order_date AND delivery_date
GROUP BY backlog_date
