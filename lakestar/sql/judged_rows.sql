-- The rows of `typed` with their place among the rows of their trip key, and their validity.
SELECT *,
    row_number() OVER (
        PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id
        ORDER BY passenger_count NULLS FIRST, trip_distance NULLS FIRST, rate_code_id NULLS FIRST,
            store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST,
            mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
            total_amount NULLS FIRST, congestion_surcharge NULLS FIRST, airport_fee NULLS FIRST,
            cbd_congestion_fee NULLS FIRST, tie_break) AS place,
    vendor_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AS has_key,
    coalesce(has_key AND tpep_pickup_datetime < tpep_dropoff_datetime
        AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0, false) AS is_valid
FROM typed
