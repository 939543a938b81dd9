WITH lines AS {{csv_lines}},
headers AS (
    SELECT file_name, CAST(generate_subscripts(fields, 1) AS INT) AS column_position, unnest(fields) AS column_name
    FROM lines WHERE line_no = 1),
records AS (SELECT *, ' ' AS time_separators FROM lines WHERE line_no <> 1),
cells AS (
    SELECT headers.*, line_id, nullif(fields[column_position], '') AS text, doubles[column_position] AS number,
        times[column_position] AS moment, CASE WHEN regexp_full_match(trim(text), '[+-]?\d+') THEN text END AS digits
    FROM headers LEFT JOIN {{parsed_fields}} USING (file_name))
SELECT file_name, column_position, column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(digits AS INT)) THEN 'int'
        WHEN count(TRY_CAST(digits AS BIGINT)) THEN 'bigint'
        WHEN count(number) THEN 'double'
        WHEN count(moment) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS filled_values, count(line_id) - count(text) AS null_values
FROM cells
GROUP BY ALL
