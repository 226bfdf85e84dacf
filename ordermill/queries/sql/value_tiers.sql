-- The upper customer tiers with their inclusive bounds in dollars.
SELECT * FROM (VALUES ('Silver ($1M - $2M)', 1000000), ('Gold ($2M - $3M)', 2000000), ('Platinum ($3M+)', 3000000))
    AS tiers(value_tier, bound)
