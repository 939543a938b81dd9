SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
    count(*) FILTER (total_amount >= 0) AS bills, count(*) FILTER (total_amount < 0) AS reversals,
    round(sum(greatest(total_amount, 0)), 2) AS billed_amount, round(sum(total_amount), 2) AS net_amount,
    CASE sign(net_amount) WHEN 1 THEN 'rebilled' WHEN -1 THEN 'over_refunded' ELSE 'cancelled' END AS outcome
FROM (SELECT DISTINCT * EXCLUDE (file_month, tie_break, place) FROM {{judged_raw_rows}})
WHERE has_key AND isfinite(total_amount)
GROUP BY 1, 2, 3, 4, 5
HAVING reversals > 0
