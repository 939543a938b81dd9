-- The silver locations.
WITH lookup AS (SELECT *, NULL AS release_date FROM raw_zones)
SELECT * EXCLUDE (release_date) FROM {{least_zone_rows}}
WHERE borough IS NOT NULL AND zone IS NOT NULL AND service_zone IS NOT NULL
