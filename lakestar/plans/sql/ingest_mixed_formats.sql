WITH typed AS {{pooled_deliveries}},
survivors AS (FROM {{judged_rows}} WHERE place = 1)
SELECT silver.*, tie_break AS source_format
FROM {{silver_form}} AS silver
JOIN survivors USING (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id)
