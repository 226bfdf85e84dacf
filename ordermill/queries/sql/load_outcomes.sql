-- Whether each table accepts each load, decided one load after the other.
-- uses: sent_ids
WITH RECURSIVE loads AS (
    SELECT load_no, lag(load_no) OVER (ORDER BY load_no) AS previous FROM (SELECT load_no FROM sent_ids UNION SELECT 0)
), clashes AS (
    SELECT later.table_name, later.load_no, list(DISTINCT earlier.load_no) AS with_loads
    FROM sent_ids later JOIN sent_ids earlier USING (table_name, id)
    WHERE later.sent_rows > 1 AND earlier.load_no < later.load_no
    GROUP BY ALL
), progress(table_name, load_no, accepted_loads) AS (
    SELECT unnest(['customers', 'addresses', 'items', 'orders']), 0, [0]
    UNION ALL
    SELECT p.table_name, l.load_no,
           CASE WHEN list_has_any(accepted_loads, with_loads) THEN accepted_loads ELSE accepted_loads || [l.load_no] END
    FROM progress p
    JOIN loads l ON l.previous = p.load_no
    LEFT JOIN clashes c ON c.table_name = p.table_name AND c.load_no = l.load_no
)
SELECT *, list_contains(accepted_loads, load_no) AS accepted FROM progress
