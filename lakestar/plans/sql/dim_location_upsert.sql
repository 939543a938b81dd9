SELECT sha256(CAST(location_id AS VARCHAR)) AS location_sk, location_id, arg_max(borough, release_date) AS borough,
    arg_max(zone, release_date) AS zone, arg_max(service_zone, release_date) AS service_zone,
    min(release_date) AS first_release, max(release_date) AS last_release,
    max(release_date) = (SELECT max(release_date) FROM zone_releases) AS is_active
FROM {{release_zones}}
GROUP BY location_id
