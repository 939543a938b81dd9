-- The rows of `silver` with the keys of `dimension` in place of the location ids.
SELECT sha256(concat_ws('||', vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime)) AS trip_sk,
    vendor_id, trip_date, tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration, passenger_count, trip_distance,
    rate_code_id, store_and_fwd_flag, pickup.location_sk AS pu_location_sk, dropoff.location_sk AS do_location_sk,
    payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, airport_fee, cbd_congestion_fee
FROM silver
LEFT JOIN dimension AS pickup ON pu_location_id = pickup.location_id
LEFT JOIN dimension AS dropoff ON do_location_id = dropoff.location_id
