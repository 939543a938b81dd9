-- Every hour of the delivered months.
SELECT unnest(range(month, month + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour_start
FROM (SELECT DISTINCT CAST(date_trunc('month', file_month) AS TIMESTAMP) AS month FROM raw_trips)
