WITH cells AS (
    SELECT *, column_type NOT IN ('TIMESTAMP', 'VARCHAR') AS is_numeric,
        CASE WHEN is_numeric THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM {{raw_cells}} JOIN {{trip_columns}} USING (column_name))
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(*) FILTER (isnan(number)) AS nan_count,
    CASE WHEN column_type = 'DOUBLE' THEN count(DISTINCT number) FILTER (NOT isnan(number))
        ELSE count(DISTINCT text) END AS distinct_count,
    CASE WHEN is_numeric THEN count(*) FILTER (number < 0) END AS negative_count,
    min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value,
    avg(number) FILTER (isfinite(number)) AS mean_value
FROM cells
GROUP BY file_month, column_name, column_type, is_numeric
