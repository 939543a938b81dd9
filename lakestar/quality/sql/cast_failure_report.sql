WITH records AS (SELECT *, ' ' AS time_separators FROM {{csv_lines}} WHERE line_no <> 1)
SELECT column_name, fields[position] AS raw_value, count(*) AS failures, count(DISTINCT file_name) AS file_count,
    min(line_id) AS first_line_id
FROM {{parsed_fields}} JOIN {{trip_columns}} ON position <= len(fields)
WHERE column_name NOT IN ('vendorid', 'store_and_fwd_flag') AND fields[position] <> ''
    AND CASE column_type
        WHEN 'DOUBLE' THEN doubles[position] IS NULL
        WHEN 'TIMESTAMP' THEN times[position] IS NULL
        ELSE ints[position] IS NULL
    END
GROUP BY ALL
