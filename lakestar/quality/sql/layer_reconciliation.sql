WITH known AS (SELECT location_id FROM {{zones}})
SELECT file_month,
    CASE WHEN NOT has_key THEN 'null_key'
        WHEN place > 1 THEN 'duplicate'
        WHEN NOT is_valid THEN 'invalid'
        WHEN pu_location_id IN (FROM known) AND do_location_id IN (FROM known) THEN 'loaded'
        ELSE 'loaded_unmatched'
    END AS outcome,
    count(*) AS row_count, round(coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0), 2) AS total_amount
FROM {{judged_raw_rows}}
GROUP BY 1, 2
