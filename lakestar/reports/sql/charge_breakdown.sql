SELECT CAST(date_trunc('month', trip_date) AS DATE) AS trip_month, vendor_id, charge,
    count(*) FILTER (paid <> 0) AS charged_trips, charged_trips / count(*) AS charged_share,
    round(sum(paid), 2) AS amount
FROM {{measurable_trips}}
UNPIVOT (paid FOR charge IN (
    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee,
    cbd_congestion_fee))
GROUP BY 1, 2, 3
