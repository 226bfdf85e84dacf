-- uses: cleaned_addresses
WITH spellings AS (
    SELECT map(string_split('ß æ Æ œ Œ ø Ø ł Ł đ Đ ð Ð þ Þ', ' '),
               string_split('ss ae Ae oe Oe o O l L d D d D th Th', ' ')) AS spelled_out
), folded AS (
    SELECT *, string_split(translate(strip_accents(addressline), '０１２３４５６７８９''’', '0123456789'), '') AS characters,
           array_to_string([coalesce(spelled_out[c], c) FOR c IN characters], '') AS letters,
           '([a-zA-Z])[^\pL\pN\pZ\pC.,-]+([a-zA-Z])' AS stray_symbols
    FROM cleaned_addresses, spellings
    WHERE reject_reasons <> ''
), respelled AS (
    SELECT *, regexp_replace(regexp_replace(letters, stray_symbols, '\1\2', 'g'), stray_symbols, '\1\2', 'g') AS joined,
           trim(regexp_replace(joined, '[^a-zA-Z0-9.,-]+', ' ', 'g'), ' ') AS plain_line
    FROM folded
)
SELECT id, addressline, reject_reasons,
       CASE WHEN city IS NOT NULL AND try_cast(regexp_extract(plain_line, '[0-9]+') AS BIGINT) IS NOT NULL
                 AND NOT regexp_matches(letters, '[^\PLa-zA-Z]')
            THEN plain_line END AS suggested_line
FROM respelled
