-- Without the audit columns, which differ from load to load.
SELECT locationid, nullif(borough, '') AS borough, nullif(zone, '') AS zone, nullif(service_zone, '') AS service_zone
FROM raw_zones
