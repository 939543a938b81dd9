WITH bronze AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS bronze_rows FROM raw_trips GROUP BY 1)
SELECT trip_date, bronze_rows, count(vendor_id) AS silver_rows, coalesce(sum(trip_duration), 0) AS silver_minutes,
    round(coalesce(sum(tip_amount), 0), 2) AS silver_tips
FROM bronze LEFT JOIN {{trips}} USING (trip_date)
GROUP BY ALL
