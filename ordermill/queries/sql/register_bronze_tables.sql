-- uses: raw_cells
SELECT table_name, column_name, column_no, count(is_cell) AS row_count, count(cell) AS filled_count
FROM raw_cells
GROUP BY ALL
