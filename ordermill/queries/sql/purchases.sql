-- uses: consolidated_lines
SELECT order_id, item_id FROM consolidated_lines WHERE quantity > 0 AND order_id IS NOT NULL AND item_id IS NOT NULL
