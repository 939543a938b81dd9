SELECT pu_location_id, pickup.zone AS pu_zone,
    CAST(row_number() OVER (PARTITION BY pu_location_id ORDER BY count(*) DESC, do_location_id) AS INT) AS dest_rank,
    do_location_id, dropoff.zone AS do_zone, count(*) AS trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY pu_location_id) AS trip_share
FROM {{trips}}
JOIN {{zones}} AS pickup ON pu_location_id = pickup.location_id
JOIN {{zones}} AS dropoff ON do_location_id = dropoff.location_id
GROUP BY pu_location_id, pu_zone, do_location_id, do_zone
QUALIFY dest_rank <= 5
