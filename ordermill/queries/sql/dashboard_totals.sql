-- uses: order_line_facts
SELECT CASE WHEN grouping(f.order_month) = 1 THEN '(all)' ELSE f.order_month END AS order_month,
       CASE WHEN grouping(f.state) = 1 THEN '(all)' ELSE f.state END AS state,
       CASE WHEN grouping(f.order_type) = 1 THEN '(all)' ELSE f.order_type END AS order_type,
       coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM order_line_facts f
GROUP BY CUBE (f.order_month, f.state, f.order_type)
HAVING count(*) > 0
