-- uses: cleaned_addresses
SELECT id, city, state, country FROM cleaned_addresses
