-- uses: cleaned_addresses, zip_lookup
SELECT id, house_number, street, city, state, country, postal_code, created_on, addressline,
       true AS is_invalid, reject_reasons
FROM cleaned_addresses LEFT JOIN zip_lookup USING (city_key, state_key)
WHERE reject_reasons <> ''
