-- The rows of `records` as typed trips.
SELECT file_name, fields[1] AS vendor_id, times[2] AS tpep_pickup_datetime, times[3] AS tpep_dropoff_datetime,
    ints[4] AS passenger_count, doubles[5] AS trip_distance, ints[6] AS rate_code_id, fields[7] AS store_and_fwd_flag,
    ints[8] AS pu_location_id, ints[9] AS do_location_id, ints[10] AS payment_type, doubles[11] AS fare_amount,
    doubles[12] AS extra, doubles[13] AS mta_tax, doubles[14] AS tip_amount, doubles[15] AS tolls_amount,
    doubles[16] AS improvement_surcharge, doubles[17] AS total_amount, doubles[18] AS congestion_surcharge,
    doubles[19] AS airport_fee, doubles[20] AS cbd_congestion_fee, corrupt_line
FROM {{parsed_fields}}
