-- One row per cell of the raw trips, with the value as text.
FROM (SELECT file_month, CAST(COLUMNS(* EXCLUDE (file_month)) AS VARCHAR) FROM raw_trips)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
