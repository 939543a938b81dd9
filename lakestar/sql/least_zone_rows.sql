-- The least row per id and release of `lookup`, with empty text as null.
SELECT * FROM (
    SELECT release_date, locationid AS location_id, nullif(borough, '') AS borough, nullif(zone, '') AS zone,
        nullif(service_zone, '') AS service_zone
    FROM lookup
    WHERE locationid IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY release_date, location_id ORDER BY borough NULLS FIRST, zone NULLS FIRST, service_zone NULLS FIRST) = 1
