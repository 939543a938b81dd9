WITH records AS (
    SELECT file_name, [nullif(field, '') FOR field IN fields] AS fields, ' ' AS time_separators, NULL AS corrupt_line
    FROM {{csv_lines}}
    WHERE line_no <> 1)
SELECT * EXCLUDE (corrupt_line) FROM {{parsed_trips}}
