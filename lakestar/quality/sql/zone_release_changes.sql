WITH kept AS {{release_zones}}, ends AS {{trip_ends}},
releases AS (
    SELECT release_date, lead(release_date) OVER (ORDER BY release_date) AS next_date FROM zone_releases GROUP BY 1),
carried AS (
    SELECT kept.* REPLACE (next_date AS release_date) FROM kept JOIN releases USING (release_date)
    WHERE next_date IS NOT NULL),
changes AS (
    SELECT release_date, location_id,
        CASE WHEN carried.zone IS NULL THEN 'insert' WHEN kept.zone IS NULL THEN 'delete' ELSE 'update' END
            AS change_type,
        nullif(concat_ws(',',
            if(carried.borough != kept.borough, 'borough', NULL),
            if(carried.service_zone != kept.service_zone, 'service_zone', NULL),
            if(carried.zone != kept.zone, 'zone', NULL)), '') AS changed_columns
    FROM carried FULL JOIN kept USING (release_date, location_id))
SELECT *, (SELECT count(*) FROM ends WHERE ends.location_id = changes.location_id AND trip_date < release_date)
    AS earlier_trip_ends
FROM changes
WHERE change_type != 'update' OR changed_columns IS NOT NULL
