-- uses: product_kpis
WITH measured AS (
    SELECT 'revenue' AS ranked_by, total_item_revenue AS measure, * FROM product_kpis
    UNION ALL SELECT 'units', total_units_sold, * FROM product_kpis
)
SELECT ranked_by,
       row_number() OVER (PARTITION BY ranked_by ORDER BY measure DESC, id, item_name NULLS LAST)::INTEGER AS item_rank,
       id, item_name, total_units_sold, total_item_revenue
FROM measured
WHERE measure IS NOT NULL
QUALIFY item_rank <= 20
