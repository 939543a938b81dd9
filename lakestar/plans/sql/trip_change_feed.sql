SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
    CASE WHEN old.trip_date IS NULL THEN 'insert' WHEN new.trip_date IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(',',
        CASE WHEN old.airport_fee IS DISTINCT FROM new.airport_fee THEN 'airport_fee' END,
        CASE WHEN old.cbd_congestion_fee IS DISTINCT FROM new.cbd_congestion_fee THEN 'cbd_congestion_fee' END,
        CASE WHEN old.congestion_surcharge IS DISTINCT FROM new.congestion_surcharge THEN 'congestion_surcharge' END,
        CASE WHEN old.extra IS DISTINCT FROM new.extra THEN 'extra' END,
        CASE WHEN old.fare_amount IS DISTINCT FROM new.fare_amount THEN 'fare_amount' END,
        CASE WHEN old.improvement_surcharge IS DISTINCT FROM new.improvement_surcharge THEN 'improvement_surcharge' END,
        CASE WHEN old.mta_tax IS DISTINCT FROM new.mta_tax THEN 'mta_tax' END,
        CASE WHEN old.passenger_count IS DISTINCT FROM new.passenger_count THEN 'passenger_count' END,
        CASE WHEN old.payment_type IS DISTINCT FROM new.payment_type THEN 'payment_type' END,
        CASE WHEN old.rate_code_id IS DISTINCT FROM new.rate_code_id THEN 'rate_code_id' END,
        CASE WHEN old.store_and_fwd_flag IS DISTINCT FROM new.store_and_fwd_flag THEN 'store_and_fwd_flag' END,
        CASE WHEN old.tip_amount IS DISTINCT FROM new.tip_amount THEN 'tip_amount' END,
        CASE WHEN old.tolls_amount IS DISTINCT FROM new.tolls_amount THEN 'tolls_amount' END,
        CASE WHEN old.total_amount IS DISTINCT FROM new.total_amount THEN 'total_amount' END,
        CASE WHEN old.trip_distance IS DISTINCT FROM new.trip_distance THEN 'trip_distance' END)
    END AS changed_columns,
    old.total_amount AS old_total, new.total_amount AS new_total
FROM {{trips}} AS old
FULL JOIN {{corrected_trips}} AS new
    USING (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id)
WHERE changed_columns IS DISTINCT FROM ''
