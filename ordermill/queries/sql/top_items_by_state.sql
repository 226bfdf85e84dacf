-- uses: order_line_facts
WITH sales AS (
    SELECT state, item_id, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM order_line_facts
    WHERE state <> ''
    GROUP BY ALL
)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY revenue DESC, item_id)::INTEGER AS item_rank, item_id,
       revenue, units, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY state), 0)::DOUBLE AS revenue_share
FROM sales
QUALIFY item_rank <= 5
