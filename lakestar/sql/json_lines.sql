-- The JSON lines that are not blank; `object` is null unless the line is one complete object.
SELECT line_id, file_name, line_text,
    CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS object
FROM trip_json_lines
WHERE regexp_matches(line_text, '\S')
