WITH source AS (SELECT *, 0 AS tie_break FROM trip_corrections), typed AS {{typed_rows}},
states AS (
    SELECT *, CAST(issued_at AS DATE) AS issue_date,
        (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id) AS trip,
        CASE WHEN is_valid THEN if(isfinite(total_amount), total_amount, 0) END AS new_total
    FROM (FROM {{judged_rows}} UNION ALL BY NAME FROM {{judged_raw_rows}} WHERE place = 1)
    WHERE has_key
    QUALIFY row_number() OVER (PARTITION BY trip, issue_date ORDER BY issued_at DESC, correction_id DESC) = 1),
steps AS (SELECT *, lag(new_total) OVER (PARTITION BY trip ORDER BY issue_date NULLS FIRST) AS old_total FROM states)
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month, issue_date,
    count(*) FILTER (old_total IS NULL AND new_total IS NOT NULL) AS trips_added,
    count(*) FILTER (old_total IS NOT NULL AND new_total IS NULL) AS trips_removed,
    count(*) FILTER (old_total != new_total) AS trips_repriced,
    round(sum(coalesce(new_total, 0) - coalesce(old_total, 0)), 2) AS revenue_change
FROM steps
WHERE issue_date IS NOT NULL
GROUP BY ALL
