WITH counted AS (
    SELECT pu_location_id, do_location_id, count(*) OVER (
        PARTITION BY pu_location_id, do_location_id ORDER BY tpep_pickup_datetime
        RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING) - 1 AS partners
    FROM {{trips}})
SELECT pu_location_id, do_location_id, count(*) AS trip_count, CAST(sum(partners) // 2 AS BIGINT) AS pair_count,
    count(*) FILTER (partners > 0) AS shareable_count, shareable_count / trip_count AS shareable_share
FROM counted
GROUP BY 1, 2
