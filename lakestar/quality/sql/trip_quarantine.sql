SELECT * EXCLUDE (file_month, tie_break, place, has_key, is_valid),
    CASE WHEN NOT has_key THEN 'null_key'
        WHEN place > 1 THEN 'duplicate'
        WHEN tpep_pickup_datetime >= tpep_dropoff_datetime THEN 'time_order'
        WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'distance'
        WHEN fare_amount IS NULL OR fare_amount < 0 THEN 'fare'
        ELSE 'total'
    END AS reason
FROM {{judged_raw_rows}}
WHERE place > 1 OR NOT is_valid
