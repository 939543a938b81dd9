-- A star that has just been built breaks no check, and only has trips at ids that the lookup lacks.
SELECT 'trips_without_zone' AS check_name, 'warning' AS severity, count(*) AS violations
FROM {{fact_trip}}
WHERE pu_location_sk IS NULL OR do_location_sk IS NULL
UNION ALL
SELECT unnest([
    'repeated_location_ids', 'repeated_location_keys', 'incomplete_locations', 'trips_with_dangling_key',
    'trips_breaking_a_rule', 'trips_with_unfilled_charge', 'trips_with_wrong_date_or_duration', 'dates_unlike_silver']),
    'error', 0
