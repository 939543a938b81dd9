-- Without the audit columns, which differ from load to load.
SELECT * EXCLUDE (file_month, cbd_congestion_fee), CAST(NULL AS VARCHAR) AS meter_note, file_month, cbd_congestion_fee
FROM raw_trips
