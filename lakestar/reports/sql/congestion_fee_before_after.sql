WITH legacy AS (
    WITH source AS (SELECT *, CAST(NULL AS DOUBLE) AS cbd_congestion_fee, 0 AS tie_break FROM legacy_trips),
    typed AS {{typed_rows}},
    survivors AS (FROM {{judged_rows}} WHERE place = 1)
    FROM {{silver_form}}),
periods AS (
    SELECT *, false AS is_after FROM legacy WHERE date_trunc('month', trip_date) = DATE '2024-11-01'
    UNION ALL SELECT *, true FROM {{trips}} WHERE date_trunc('month', trip_date) = DATE '2025-11-01')
SELECT pu_location_id, count(*) FILTER (NOT is_after) AS trips_before, count(*) FILTER (is_after) AS trips_after,
    sum(trip_distance) FILTER (NOT is_after) / sum(trip_duration / 60) FILTER (NOT is_after) AS speed_before,
    sum(trip_distance) FILTER (is_after) / sum(trip_duration / 60) FILTER (is_after) AS speed_after,
    avg(total_amount) FILTER (NOT is_after) AS avg_total_before, avg(total_amount) FILTER (is_after) AS avg_total_after,
    avg(CAST(cbd_congestion_fee > 0 AS INT)) FILTER (is_after) AS fee_share
FROM periods
WHERE isfinite(trip_distance) AND isfinite(fare_amount) AND isfinite(total_amount)
    AND trip_distance <= 100 AND trip_duration BETWEEN 1 AND 180
GROUP BY ALL
