-- uses: product_kpis
WITH revenues AS (
    SELECT id AS item_id, sum(total_item_revenue) AS revenue FROM product_kpis GROUP BY id HAVING revenue > 0
), cumulated AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, item_id) AS so_far, sum(revenue) OVER () AS overall
    FROM revenues
)
SELECT item_id, revenue, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM cumulated
