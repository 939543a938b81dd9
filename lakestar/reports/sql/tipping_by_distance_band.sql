SELECT vendor_id, list_max([miles FOR miles IN [0, 1, 2, 5, 10, 20] IF miles <= trip_distance]) AS band_from,
    count(*) AS trip_count, avg(CAST(tip_amount > 0 AS INT)) AS tipped_share,
    sum(greatest(tip_amount, 0)) / sum(fare_amount) AS tip_rate,
    median(greatest(tip_amount, 0) / fare_amount) AS median_tip_rate
FROM {{measurable_trips}}
WHERE payment_type = 1 AND fare_amount > 0
GROUP BY 1, 2
