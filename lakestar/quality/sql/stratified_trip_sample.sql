WITH placed AS (
    SELECT *, sha256(concat_ws('||', vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime)) AS trip_sk,
        count(*) OVER (PARTITION BY pu_location_id) AS trips,
        row_number() OVER (PARTITION BY pu_location_id ORDER BY trip_sk, do_location_id) AS place
    FROM {{trips}})
SELECT trip_sk, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, total_amount,
    trips / ceil(trips / 100) AS sample_weight
FROM placed
WHERE place <= ceil(trips / 100)
