-- uses: cleaned_addresses
SELECT id, addressline, house_number, street FROM cleaned_addresses
