WITH feed AS {{messages}}, survivors AS (FROM feed WHERE place = 1)
SELECT silver.*, count(*) AS message_count
FROM {{silver_form}} AS silver
JOIN feed USING (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id)
GROUP BY ALL
