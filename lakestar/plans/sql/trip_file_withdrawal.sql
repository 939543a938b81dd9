WITH remaining AS (
    WITH source AS (SELECT *, file_month AS tie_break FROM raw_trips WHERE file_month != DATE '2025-10-01'),
    typed AS {{typed_rows}},
    survivors AS (FROM {{judged_rows}} WHERE place = 1)
    FROM {{silver_form}}),
whole AS {{trips}},
versions AS (
    SELECT * EXCLUDE (is_after), bool_or(NOT is_after) AS was_there, bool_or(is_after) AS is_there
    FROM (SELECT *, false AS is_after FROM whole UNION ALL SELECT *, true FROM remaining)
    GROUP BY ALL),
fates AS (
    SELECT trip_date, bool_or(was_there) AS was, bool_or(is_there) AS stays, count(*) AS version_count,
        sum(total_amount) FILTER (is_there AND isfinite(total_amount)) AS revenue
    FROM versions
    GROUP BY trip_date, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id)
SELECT trip_date, count(*) FILTER (was) AS trips_before, count(*) FILTER (NOT stays) AS trips_removed,
    count(*) FILTER (NOT was) AS trips_restored, count(*) FILTER (version_count = 2) AS trips_replaced,
    count(*) FILTER (stays) AS trips_after, round(coalesce(sum(revenue), 0), 2) AS revenue_after
FROM fates
GROUP BY trip_date
