-- uses: valid_addresses, zip_lookup
WITH misses AS (
    SELECT state_key, city_key, count(*) AS address_rows
    FROM valid_addresses LEFT JOIN zip_lookup USING (city_key, state_key)
    WHERE postal_code IS NULL AND state_key <> '' AND city_key <> ''
    GROUP BY ALL
)
SELECT m.*, z.city_key AS suggested_city_key, levenshtein(m.city_key, z.city_key)::INTEGER AS edit_distance
FROM misses m
LEFT JOIN zip_lookup z
    ON z.state_key = m.state_key AND z.postal_code IS NOT NULL AND levenshtein(m.city_key, z.city_key) <= 2
QUALIFY row_number() OVER (PARTITION BY m.state_key, m.city_key ORDER BY edit_distance, z.city_key) = 1
