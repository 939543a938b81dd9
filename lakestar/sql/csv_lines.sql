-- The CSV lines that are not blank, each with its list of fields.
SELECT line_id, file_name, line_no,
    [CASE WHEN regexp_full_match(field, '".*"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM trip_csv_lines
WHERE regexp_matches(line_text, '\S')
