-- The valid rows of `survivors` with defaults and derived columns.
SELECT vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date, tpep_pickup_datetime, tpep_dropoff_datetime,
    (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60
        AS trip_duration,
    passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type,
    fare_amount,
    if(NOT isnan(extra), extra, 0) AS extra,
    if(NOT isnan(mta_tax), mta_tax, 0) AS mta_tax,
    if(NOT isnan(tip_amount), tip_amount, 0) AS tip_amount,
    if(NOT isnan(tolls_amount), tolls_amount, 0) AS tolls_amount,
    if(NOT isnan(improvement_surcharge), improvement_surcharge, 0) AS improvement_surcharge,
    total_amount,
    if(NOT isnan(congestion_surcharge), congestion_surcharge, 0) AS congestion_surcharge,
    if(NOT isnan(airport_fee), airport_fee, 0) AS airport_fee,
    if(NOT isnan(cbd_congestion_fee), cbd_congestion_fee, 0) AS cbd_congestion_fee
FROM survivors
WHERE is_valid
