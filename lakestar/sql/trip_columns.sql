-- The raw trip columns with their positions and types.
SELECT row_number() OVER () AS position, column_name, column_type
FROM (DESCRIBE SELECT * EXCLUDE (file_month) FROM raw_trips)
