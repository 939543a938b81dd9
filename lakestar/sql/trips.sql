-- The silver trips.
WITH survivors AS (FROM {{judged_raw_rows}} WHERE place = 1)
FROM {{silver_form}}
