WITH keyed AS (
    SELECT array_to_string(list_sort(list(DISTINCT tie_break)), '+') AS formats, count(*) AS row_count,
        count(DISTINCT (
            passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax,
            tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
            cbd_congestion_fee)) AS versions
    FROM {{pooled_deliveries}}
    WHERE COLUMNS('vendor_id|datetime|location_id') IS NOT NULL
    GROUP BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id)
SELECT formats, count(*) AS trip_count, CAST(sum(row_count) AS BIGINT) AS row_count,
    count(*) FILTER (versions > 1) AS conflicting_trips
FROM keyed
GROUP BY formats
