WITH months AS (SELECT DISTINCT CAST(date_trunc('month', trip_date) AS DATE) AS trip_month FROM {{trips}}),
days AS (SELECT unnest(range(trip_month, trip_month + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS midnight, * FROM months)
SELECT CAST(midnight AS DATE) AS trip_date, trip_month, CAST(year(midnight) AS INT) AS year,
    CAST(quarter(midnight) AS INT) AS quarter, CAST(week(midnight) AS INT) AS iso_week,
    CAST(isodow(midnight) AS INT) AS day_of_week, dayname(midnight) AS day_name,
    (epoch(timezone('America/New_York', midnight + INTERVAL 1 DAY))
        - epoch(timezone('America/New_York', midnight))) / 3600 AS clock_hours
FROM days
