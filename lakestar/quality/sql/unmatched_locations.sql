SELECT trip_end, location_id,
    CASE WHEN location_id IN (SELECT locationid FROM raw_zones) THEN 'rejected' ELSE 'absent' END AS cause,
    count(*) AS trip_count, min(trip_date) AS first_date, max(trip_date) AS last_date
FROM {{trip_ends}} ANTI JOIN {{zones}} USING (location_id)
GROUP BY trip_end, location_id
