SELECT member.key AS field_name,
    CASE WHEN member.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(member.type)
        WHEN member.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS value_kind,
    count(DISTINCT line_id) AS line_count, count(DISTINCT file_name) AS file_count, min(file_name) AS first_file,
    lower(member.key) IN (SELECT column_name FROM {{trip_columns}}) AS in_schema
FROM {{json_lines}}, json_each(object) AS member
GROUP BY 1, 2
