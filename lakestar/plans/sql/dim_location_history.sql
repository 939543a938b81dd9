WITH releases AS (
    SELECT release_date, row_number() OVER (ORDER BY release_date) AS edition FROM zone_releases GROUP BY 1),
runs AS (
    SELECT *,
        edition - row_number() OVER (PARTITION BY location_id, borough, zone, service_zone ORDER BY edition) AS run
    FROM {{release_zones}} JOIN releases USING (release_date)),
versions AS (
    SELECT location_id, borough, zone, service_zone, min(release_date) AS valid_from, max(edition) + 1 AS edition
    FROM runs
    GROUP BY location_id, borough, zone, service_zone, run)
SELECT sha256(CAST(location_id AS VARCHAR)) AS location_sk, location_id, borough, zone, service_zone, valid_from,
    release_date AS valid_to, release_date IS NULL AS is_current
FROM versions LEFT JOIN releases USING (edition)
