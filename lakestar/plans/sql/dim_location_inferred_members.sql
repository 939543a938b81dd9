WITH lookup AS (SELECT *, NULL AS release_date FROM raw_zones),
members AS (FROM {{least_zone_rows}} WHERE borough IS NOT NULL AND zone IS NOT NULL),
used AS (SELECT location_id, count(*) AS ends FROM {{trip_ends}} GROUP BY 1)
SELECT sha256(CAST(location_id AS VARCHAR)) AS location_sk, location_id, coalesce(borough, 'Unknown') AS borough,
    coalesce(zone, 'Unknown') AS zone, coalesce(service_zone, 'Unknown') AS service_zone,
    members.zone IS NULL AS is_inferred, coalesce(ends, 0) AS trip_ends
FROM members FULL JOIN used USING (location_id)
