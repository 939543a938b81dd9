SELECT sha256(concat_ws('||', vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime)) AS trip_sk,
    vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, count(*) AS trip_count,
    count(DISTINCT pu_location_id) AS pickup_locations, count(DISTINCT do_location_id) AS dropoff_locations
FROM {{trips}}
GROUP BY ALL
HAVING count(*) > 1
