SELECT pu_location_id, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - to_minutes(shift) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS pickups, sum(total_amount) AS revenue,
    avg(trip_distance) AS avg_distance
FROM (SELECT *, unnest([0, 15, 30, 45]) AS shift FROM {{messages}})
WHERE is_valid AND isfinite(trip_distance) AND isfinite(fare_amount) AND isfinite(total_amount)
GROUP BY 1, 2
