SELECT sha256(concat_ws('||', vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime)) AS trip_sk,
    vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount,
    pickup.borough AS pu_borough, pickup.zone AS pu_zone, pickup.service_zone AS pu_service_zone,
    dropoff.borough AS do_borough, dropoff.zone AS do_zone, dropoff.service_zone AS do_service_zone
FROM {{trips}}
LEFT JOIN {{zones}} AS pickup ON pu_location_id = pickup.location_id
LEFT JOIN {{zones}} AS dropoff ON do_location_id = dropoff.location_id
