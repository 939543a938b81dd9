-- Both ends of every silver trip.
WITH silver AS {{trips}}
SELECT 'pickup' AS trip_end, pu_location_id AS location_id, tpep_pickup_datetime AS moment, * FROM silver
UNION ALL SELECT 'dropoff', do_location_id, tpep_dropoff_datetime, * FROM silver
