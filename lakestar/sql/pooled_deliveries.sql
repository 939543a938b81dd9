-- The typed rows of all three deliveries, with their format as `tie_break`.
WITH source AS (FROM raw_trips)
SELECT *, 'parquet' AS tie_break FROM {{typed_rows}}
UNION ALL BY NAME SELECT *, 'csv' AS tie_break FROM {{ingest_trips_csv}}
UNION ALL BY NAME SELECT *, 'json' AS tie_break FROM {{ingest_trips_json}}
