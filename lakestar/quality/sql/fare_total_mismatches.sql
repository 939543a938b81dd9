SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, total_amount,
    round(itemized, 2) AS itemized_amount, round(total_amount - itemized, 2) AS difference
FROM (
    SELECT *, fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge + congestion_surcharge
        + airport_fee + cbd_congestion_fee AS itemized
    FROM {{measurable_trips}})
WHERE abs(total_amount - itemized) > 0.005
