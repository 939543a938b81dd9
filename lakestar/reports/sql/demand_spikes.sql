WITH counts AS (
    SELECT pu_location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips
    FROM {{trips}}
    GROUP BY ALL),
grid AS (
    SELECT pu_location_id, unnest((SELECT list(hour_start) FROM {{calendar_hours}})) AS hour_start
    FROM (SELECT DISTINCT pu_location_id FROM counts))
SELECT pu_location_id, hour_start, coalesce(trips, 0) AS pickups,
    median(pickups) OVER (PARTITION BY pu_location_id, isodow(hour_start), hour(hour_start)) AS usual_pickups
FROM grid LEFT JOIN counts USING (pu_location_id, hour_start)
QUALIFY pickups >= 4 AND pickups >= 4 * usual_pickups
