-- The silver locations of each release.
WITH lookup AS (FROM zone_releases)
FROM {{least_zone_rows}} WHERE borough IS NOT NULL AND zone IS NOT NULL AND service_zone IS NOT NULL
