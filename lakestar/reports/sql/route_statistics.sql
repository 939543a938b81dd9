SELECT pu_location_id, do_location_id, count(*) AS trip_count, median(trip_duration) AS median_minutes,
    quantile_cont(trip_duration, 0.9) AS p90_minutes, stddev_samp(trip_duration) AS stddev_minutes,
    median(trip_distance) AS median_distance, median(fare_amount) AS median_fare
FROM {{measurable_trips}}
GROUP BY ALL
