WITH grid AS (
    SELECT location_id, unnest((SELECT list(hour_start) FROM {{calendar_hours}})) AS hour_start FROM {{zones}}),
ends AS (SELECT location_id, date_trunc('hour', moment) AS hour_start, trip_end FROM {{trip_ends}})
SELECT location_id, hour_start, count(*) FILTER (trip_end = 'pickup') AS pickups,
    count(*) FILTER (trip_end = 'dropoff') AS dropoffs
FROM grid LEFT JOIN ends USING (location_id, hour_start)
GROUP BY ALL
