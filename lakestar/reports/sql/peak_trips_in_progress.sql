WITH spread AS (
    SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
        unnest(range(date_trunc('hour', pickup), dropoff, INTERVAL 1 HOUR)) AS hour_start
    FROM {{trips}}),
clipped AS (
    SELECT hour_start, greatest(pickup, hour_start) AS enters, least(dropoff, hour_start + INTERVAL 1 HOUR) AS leaves
    FROM spread),
levels AS (
    SELECT hour_start, moment, sum(step) OVER (PARTITION BY hour_start ORDER BY moment) AS under_way
    FROM (SELECT hour_start, unnest([enters, leaves]) AS moment, unnest([1, -1]) AS step FROM clipped)),
peaks AS (SELECT DISTINCT ON (hour_start) * FROM levels ORDER BY hour_start, under_way DESC, moment)
SELECT hour_start, count(*) AS active_trips, CAST(under_way AS BIGINT) AS peak_trips, moment AS peak_at,
    sum(epoch_us(leaves) - epoch_us(enters)) / 60e6 AS occupied_minutes
FROM clipped JOIN peaks USING (hour_start)
GROUP BY ALL
