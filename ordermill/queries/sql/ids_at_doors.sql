-- uses: valid_addresses
SELECT DISTINCT state_key, city_key, street_key, house_number, id
FROM valid_addresses
WHERE id IS NOT NULL AND state_key <> '' AND city_key <> '' AND street_key <> ''
