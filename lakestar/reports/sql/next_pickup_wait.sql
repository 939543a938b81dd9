WITH silver AS {{trips}},
waits AS (
    SELECT arrived.do_location_id AS location_id, CAST(hour(arrived.tpep_dropoff_datetime) AS INT) AS hour_of_day,
        (epoch_us(leaving.tpep_pickup_datetime) - epoch_us(arrived.tpep_dropoff_datetime)) / 1e6 AS wait
    FROM silver AS arrived
    ASOF LEFT JOIN silver AS leaving
        ON leaving.vendor_id = arrived.vendor_id AND leaving.pu_location_id = arrived.do_location_id
        AND arrived.tpep_dropoff_datetime < leaving.tpep_pickup_datetime)
SELECT location_id, hour_of_day, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS matched_dropoffs,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
