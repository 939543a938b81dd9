WITH gaps AS (
    SELECT pu_location_id, vendor_id, tpep_pickup_datetime AS pickup,
        pickup > lag(pickup) OVER (PARTITION BY pu_location_id ORDER BY pickup) + INTERVAL 10 MINUTE AS after_gap
    FROM {{messages}}
    WHERE is_valid),
numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY pu_location_id ORDER BY pickup) AS run FROM gaps)
SELECT pu_location_id, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS pickups,
    count(DISTINCT vendor_id) AS vendor_count
FROM numbered
GROUP BY pu_location_id, run
