WITH balances AS (
    SELECT location_id, CAST(moment AS DATE) AS flow_date, trip_end,
        CAST(sum(if(trip_end = 'dropoff', 1, -1)) OVER (PARTITION BY location_id, flow_date ORDER BY moment) AS BIGINT)
            AS balance
    FROM {{trip_ends}})
SELECT location_id, flow_date, count(*) FILTER (trip_end = 'pickup') AS pickups,
    count(*) FILTER (trip_end = 'dropoff') AS dropoffs, dropoffs - pickups AS net_flow,
    greatest(max(balance), 0) AS max_surplus, greatest(-min(balance), 0) AS max_deficit
FROM balances
GROUP BY 1, 2
