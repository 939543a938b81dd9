SELECT pu_location_id, trip_date, count(*) AS trip_count, sum(total_amount) AS revenue,
    sum(revenue) OVER (PARTITION BY pu_location_id ORDER BY trip_date RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY pu_location_id, date_trunc('month', trip_date) ORDER BY trip_date) AS revenue_mtd,
    CAST(rank() OVER (PARTITION BY trip_date ORDER BY trip_count DESC) AS INT) AS day_rank
FROM {{measurable_trips}}
GROUP BY pu_location_id, trip_date
