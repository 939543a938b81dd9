SELECT trip_date, count(*) AS trip_count, sum(total_amount) AS revenue,
    count(*) FILTER (payment_type = 1) AS card_trips,
    count(*) FILTER (payment_type = 2) AS cash_trips,
    count(*) FILTER (payment_type = 0) AS app_trips,
    trip_count - card_trips - cash_trips - app_trips AS other_trips,
    sum(if(payment_type = 1, total_amount, 0)) AS card_revenue,
    sum(if(payment_type = 2, total_amount, 0)) AS cash_revenue,
    sum(if(payment_type = 0, total_amount, 0)) AS app_revenue,
    sum(if(payment_type IN (0, 1, 2), 0, total_amount)) AS other_revenue,
    card_trips / trip_count AS card_share
FROM {{measurable_trips}}
GROUP BY trip_date
