-- Every raw address, parsed, standardised and judged.
WITH spaced AS (
    SELECT id, addressline, createdOn AS created_on,
           try_cast(regexp_extract(addressline, '[0-9]+') AS BIGINT) AS house_number,
           trim(regexp_replace(regexp_replace(addressline, '^[^0-9]*[0-9]+[\x09-\x0D .,]*', ''),
                               '[\x09-\x0D ]+', ' ', 'g'), ' ') AS street,
           trim(regexp_replace(city, '[^a-zA-Z-]+', ' ', 'g'), ' ') AS city,
           trim(regexp_replace(state, '[^a-zA-Z-]+', ' ', 'g'), ' ') AS state,
           upper(trim(regexp_replace(country, '[\x09-\x0D ]+', ' ', 'g'), ' ')) AS country
    FROM raw_addresses
), titled AS (
    SELECT * REPLACE (
        array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(street), ' ')], ' ') AS street,
        array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(city), ' ')], ' ') AS city,
        array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(state), ' ')], ' ') AS state)
    FROM spaced
)
SELECT *,
       regexp_replace(lower(street), '[^a-z0-9]', '', 'g') AS street_key,
       regexp_replace(lower(city), '[^a-z]', '', 'g') AS city_key,
       regexp_replace(lower(state), '[^a-z]', '', 'g') AS state_key,
       concat_ws(',', CASE WHEN house_number IS NULL THEN 'no_house_number' END,
                 CASE WHEN regexp_matches(street, '[^a-zA-Z0-9 .,-]') THEN 'bad_street_character' END,
                 CASE WHEN city IS NULL THEN 'no_city' END) AS reject_reasons
FROM titled
