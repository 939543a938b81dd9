WITH dated AS (
    SELECT *, pu_location_id AS location_id,
        (SELECT max(release_date) FROM zone_releases WHERE release_date <= trip_date) AS release_date
    FROM {{measurable_trips}})
SELECT pu_location_id, borough, zone, count(*) AS trip_count, sum(total_amount) AS revenue,
    min(trip_date) AS first_date, max(trip_date) AS last_date
FROM dated LEFT JOIN {{release_zones}} USING (release_date, location_id)
GROUP BY ALL
