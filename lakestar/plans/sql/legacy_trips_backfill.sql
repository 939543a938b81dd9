WITH source AS (SELECT *, 0 AS tie_break FROM (FROM raw_trips UNION ALL BY NAME FROM legacy_trips)),
typed AS {{typed_rows}},
survivors AS (FROM {{judged_rows}} WHERE place = 1)
FROM {{silver_form}}
