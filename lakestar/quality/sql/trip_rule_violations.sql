SELECT file_month, vendor_id, count(*) AS row_count,
    count(*) FILTER (NOT has_key) AS null_key,
    count(*) FILTER (tpep_pickup_datetime >= tpep_dropoff_datetime) AS bad_time_order,
    count(*) FILTER (trip_distance IS NULL OR trip_distance <= 0) AS bad_distance,
    count(*) FILTER (fare_amount IS NULL OR fare_amount < 0) AS bad_fare,
    count(*) FILTER (total_amount IS NULL OR total_amount < 0) AS bad_total,
    count(*) FILTER (is_valid) AS valid_rows,
    valid_rows / row_count AS valid_share,
    count(*) FILTER (isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount)) AS nan_rows,
    count(*) FILTER (list_bool_or([charge IS NULL OR isnan(charge) FOR charge IN [
        extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee,
        cbd_congestion_fee]])) AS defaulted_rows
FROM {{judged_raw_rows}}
GROUP BY file_month, vendor_id
