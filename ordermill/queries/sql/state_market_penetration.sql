-- uses: valid_orders, valid_addresses
WITH areas AS (
    SELECT regexp_replace(lower(state_name), '[^a-z]', '', 'g') AS state_key, zip,
           max(CASE WHEN zip <> '' AND regexp_full_match(population, '[0-9]{1,9}')
                    THEN population::BIGINT END) AS people
    FROM raw_zips
    GROUP BY 1, 2
), states AS (
    SELECT state_key, coalesce(sum(people), 0)::BIGINT AS population FROM areas WHERE state_key <> '' GROUP BY state_key
), rated AS (
    SELECT state_key, population, count(DISTINCT o.id) AS order_count, count(DISTINCT customer_id) AS customer_count,
           100000 * count(DISTINCT customer_id) / nullif(population, 0) AS customers_per_100k
    FROM states LEFT JOIN valid_addresses a USING (state_key) LEFT JOIN valid_orders o ON o.address_id = a.id
    GROUP BY state_key, population
)
SELECT *, CASE WHEN population > 0 THEN rank() OVER (ORDER BY customers_per_100k NULLS LAST) END::INTEGER AS lowest_rank
FROM rated
