-- uses: ids_at_doors
WITH RECURSIVE links AS (
    SELECT DISTINCT a.id, b.id AS neighbour
    FROM ids_at_doors a JOIN ids_at_doors b USING (state_key, city_key, house_number)
    WHERE CASE WHEN a.id <> b.id THEN levenshtein(a.street_key, b.street_key) <= 2 END
), reached(id, origin) AS (
    SELECT id, id FROM valid_addresses WHERE id IS NOT NULL
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (id) WHERE origin < neighbour
)
SELECT id AS address_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
