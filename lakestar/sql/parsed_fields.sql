-- The rows of `records` with each of their `fields` read as a double, an int and a time.
SELECT *,
    [CASE WHEN regexp_full_match(trim(field), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
        THEN TRY_CAST(field AS DOUBLE) END FOR field IN fields] AS doubles,
    [TRY_CAST(trunc(number) AS INT) FOR number IN doubles] AS ints,
    [CASE WHEN regexp_full_match(trim(field), '\d{4}-\d\d-\d\d.([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
        AND contains(time_separators, trim(field)[11])
        THEN TRY_CAST(trim(field) AS TIMESTAMP) END FOR field IN fields] AS times
FROM records
