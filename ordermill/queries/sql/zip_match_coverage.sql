-- uses: valid_addresses, zip_lookup
SELECT state, count(*) AS address_rows, count(*) FILTER (postal_code IS NULL) AS unmatched_rows,
       count(*) FILTER (zip_count = 1) AS single_zip_rows, count(*) FILTER (zip_count > 1) AS several_zip_rows,
       count(DISTINCT city) FILTER (postal_code IS NULL) AS unmatched_cities
FROM valid_addresses LEFT JOIN zip_lookup USING (city_key, state_key)
GROUP BY state
