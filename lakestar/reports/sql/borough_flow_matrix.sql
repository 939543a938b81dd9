SELECT pickup.borough AS pu_borough, dropoff.borough AS do_borough,
    count(*) AS trip_count, sum(total_amount) AS revenue,
    avg(trip_distance) AS avg_distance, trip_count / sum(trip_count) OVER (PARTITION BY pu_borough) AS origin_share
FROM {{measurable_trips}}
LEFT JOIN {{zones}} AS pickup ON pu_location_id = pickup.location_id
LEFT JOIN {{zones}} AS dropoff ON do_location_id = dropoff.location_id
GROUP BY 1, 2
