SELECT CAST(vendorid AS VARCHAR) AS vendor_id,
    lag(tpep_pickup_datetime) OVER (PARTITION BY vendorid ORDER BY tpep_pickup_datetime) AS gap_start,
    tpep_pickup_datetime AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM raw_trips
WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
QUALIFY gap_minutes > 60
