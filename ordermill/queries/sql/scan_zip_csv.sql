SELECT nullif(zip, '') AS zip, nullif(city, '') AS city, nullif(state_name, '') AS state_name,
       nullif(county_name, '') AS county_name, nullif(population, '') AS population
FROM raw_zips
