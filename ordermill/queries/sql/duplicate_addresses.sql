-- uses: ids_at_doors
SELECT *, min(id) OVER door AS master_id, count(*) OVER door AS id_count
FROM ids_at_doors
WINDOW door AS (PARTITION BY state_key, city_key, street_key, house_number)
QUALIFY id_count > 1
