SELECT CAST(grouping(vendor_id, payment_type, rate_code_id) AS INT) AS rolled_up, vendor_id, payment_type, rate_code_id,
    count(*) AS trip_count, sum(total_amount) AS revenue,
    count(DISTINCT (pu_location_id, do_location_id)) AS route_count,
    avg(passenger_count) FILTER (passenger_count BETWEEN 1 AND 9) AS avg_passengers
FROM {{measurable_trips}}
GROUP BY CUBE (vendor_id, payment_type, rate_code_id)
HAVING count(*) > 0
