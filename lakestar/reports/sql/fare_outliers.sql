WITH judged AS (
    SELECT *, count(*) OVER route AS route_trips, quantile_cont(fare_amount, 0.25) OVER route AS q1,
        quantile_cont(fare_amount, 0.75) OVER route AS q3
    FROM {{measurable_trips}}
    WINDOW route AS (PARTITION BY pu_location_id, do_location_id))
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, fare_amount,
    CASE WHEN q1 - 3 * (q3 - q1) - fare_amount > 0.001 THEN 'low'
        WHEN fare_amount - q3 - 3 * (q3 - q1) > 0.001 THEN 'high' END AS side,
    route_trips, q1, q3
FROM judged
WHERE route_trips >= 10 AND side IS NOT NULL
