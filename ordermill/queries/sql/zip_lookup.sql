-- uses: scan_zip_csv
SELECT regexp_replace(lower(city), '[^a-z]', '', 'g') AS city_key,
       regexp_replace(lower(state_name), '[^a-z]', '', 'g') AS state_key,
       min(zip) AS postal_code, count(DISTINCT zip) AS zip_count
FROM scan_zip_csv
GROUP BY ALL
