-- The silver trips after all corrections.
WITH corrections AS (
    WITH source AS (SELECT *, 0 AS tie_break FROM trip_corrections), typed AS {{typed_rows}}
    SELECT * EXCLUDE (tie_break) FROM {{judged_rows}}),
survivors AS (
    FROM (FROM corrections UNION ALL BY NAME FROM {{judged_raw_rows}} WHERE place = 1)
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id
        ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1)
FROM {{silver_form}}
