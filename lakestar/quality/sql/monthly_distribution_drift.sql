WITH shares AS (
    SELECT file_month AS month, column_name, text,
        count(*) / sum(count(*)) OVER (PARTITION BY file_month, column_name) AS share
    FROM {{raw_cells}}
    WHERE column_name IN ('vendorid', 'passenger_count', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid',
        'dolocationid', 'payment_type')
    GROUP BY file_month, column_name, text),
pairs AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT file_month FROM raw_trips)
    QUALIFY previous_month IS NOT NULL),
compared AS (
    SELECT file_month, column_name, previous_month, text,
        max(share) FILTER (month = file_month) AS now, max(share) FILTER (month = previous_month) AS before
    FROM pairs JOIN shares ON month IN (file_month, previous_month)
    GROUP BY ALL)
SELECT file_month, column_name, previous_month, sum(abs(coalesce(now, 0) - coalesce(before, 0))) / 2 AS drift,
    count(*) - count(before) AS new_values, count(*) - count(now) AS vanished_values
FROM compared
GROUP BY ALL
