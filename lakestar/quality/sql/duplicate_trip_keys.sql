WITH source AS (
    SELECT *, file_month AS tie_break,
        row(passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax,
            tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
            cbd_congestion_fee) AS raw_values
    FROM raw_trips),
typed AS {{typed_rows}}
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, count(*) AS row_count,
    count(DISTINCT raw_values) AS version_count, count(DISTINCT file_month) AS file_count,
    count(*) FILTER (is_valid) AS valid_rows,
    bool_or(is_valid) AND bool_or(place = 1 AND NOT is_valid) AS valid_trip_lost
FROM {{judged_rows}}
WHERE has_key
GROUP BY ALL
HAVING count(*) > 1
