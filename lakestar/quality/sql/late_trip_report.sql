WITH keyed AS (
    SELECT file_month, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
        row(vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id) AS trip_key,
        file_month = min(file_month) OVER (PARTITION BY trip_key) AS is_new
    FROM {{judged_raw_rows}}
    WHERE has_key)
SELECT file_month, CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month,
    CAST(date_diff('month', pickup_month, file_month) AS INT) AS months_late, count(*) AS row_count,
    count(DISTINCT trip_key) FILTER (is_new) AS new_keys, count(DISTINCT trip_key) FILTER (NOT is_new) AS resent_keys,
    count(DISTINCT pickup_date) AS dates_touched
FROM keyed
GROUP BY ALL
