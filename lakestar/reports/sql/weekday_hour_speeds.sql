SELECT borough, CAST(isodow(trip_date) AS INT) AS day_of_week, CAST(hour(tpep_pickup_datetime) AS INT) AS hour_of_day,
    count(*) AS trip_count, sum(trip_distance) / sum(trip_duration / 60) AS speed_mph,
    speed_mph * sum(sum(trip_duration / 60)) OVER whole / sum(sum(trip_distance)) OVER whole AS speed_index
FROM {{plausible_trips}} LEFT JOIN {{zones}} ON pu_location_id = location_id
GROUP BY 1, 2, 3
WINDOW whole AS (PARTITION BY borough)
