SELECT location_id, zone AS airport, trip_end, CAST(hour(moment) AS INT) AS hour_of_day, count(*) AS trip_count,
    avg(total_amount) AS avg_total, round(sum(airport_fee), 2) AS airport_fees
FROM {{trip_ends}} JOIN {{zones}} USING (location_id)
WHERE service_zone = 'Airfield' AND isfinite(trip_distance) AND isfinite(fare_amount) AND isfinite(total_amount)
GROUP BY ALL
