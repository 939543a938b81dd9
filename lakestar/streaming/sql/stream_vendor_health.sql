SELECT vendor_id, date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (NOT is_valid) AS invalid_messages, count(*) FILTER (is_valid AND delay > 3600) AS late_messages,
    max(delay) FILTER (is_valid) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(tpep_dropoff_datetime)) / 1e6 AS delay FROM {{messages}})
GROUP BY ALL
