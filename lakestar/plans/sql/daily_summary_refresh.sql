SELECT trip_date, vendor_id, count(*) AS trip_count, sum(trip_distance) AS distance, sum(total_amount) AS revenue,
    max(total_amount) AS max_total
FROM {{corrected_trips}}
WHERE isfinite(trip_distance) AND isfinite(fare_amount) AND isfinite(total_amount)
GROUP BY ALL
