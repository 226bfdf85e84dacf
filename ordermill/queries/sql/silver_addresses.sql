-- uses: valid_addresses, zip_lookup
SELECT id, house_number, street, city, state, country, postal_code, created_on
FROM valid_addresses LEFT JOIN zip_lookup USING (city_key, state_key)
