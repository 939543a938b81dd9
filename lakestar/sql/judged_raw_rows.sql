-- Every raw trip row, typed and judged.
WITH source AS (SELECT *, file_month AS tie_break FROM raw_trips), typed AS {{typed_rows}}
FROM {{judged_rows}}
