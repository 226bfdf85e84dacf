-- uses: cleaned_addresses
SELECT * FROM cleaned_addresses WHERE reject_reasons = ''
