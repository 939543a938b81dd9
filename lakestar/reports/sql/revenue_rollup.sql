SELECT CASE grouping(trip_month, borough, pu_location_id)
        WHEN 0 THEN 'location' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
    trip_month, borough, pu_location_id, count(*) AS trip_count, sum(total_amount) AS revenue,
    sum(trip_distance) AS distance, avg(fare_amount) AS avg_fare
FROM (SELECT *, CAST(date_trunc('month', trip_date) AS DATE) AS trip_month FROM {{measurable_trips}})
LEFT JOIN {{zones}} ON pu_location_id = location_id
GROUP BY ROLLUP (trip_month, borough, pu_location_id)
HAVING count(*) > 0
