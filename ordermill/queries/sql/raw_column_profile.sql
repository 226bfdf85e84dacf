-- uses: raw_cells
SELECT 'raw_' || table_name AS table_name, column_name, count(is_cell) AS row_count,
       count(is_cell) - count(cell) AS null_count, count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count, max(same_value) AS top_value_rows
FROM (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS same_value FROM raw_cells)
GROUP BY ALL
