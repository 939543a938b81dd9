WITH lines AS {{json_lines}},
last_values AS (
    SELECT line_id, lower(member.key) AS name, arg_max_null(member.value ->> '$', member.id) AS text
    FROM lines, json_each(object) AS member
    GROUP BY ALL),
objects AS (SELECT line_id, map(list(name), list(text)) AS texts FROM last_values GROUP BY ALL),
records AS (
    SELECT file_name, ' T' AS time_separators, CASE WHEN object IS NULL THEN line_text END AS corrupt_line,
        [texts[name] FOR name IN [
            'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
            'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid', 'payment_type', 'fare_amount', 'extra',
            'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge',
            'airport_fee', 'cbd_congestion_fee']] AS fields
    FROM lines LEFT JOIN objects USING (line_id))
FROM {{parsed_trips}}
