WITH bronze AS (SELECT locationid AS location_id, count(*) AS bronze_rows FROM raw_zones GROUP BY 1)
SELECT location_id, bronze_rows, zone IS NOT NULL AS in_silver, borough, zone, service_zone
FROM bronze LEFT JOIN {{zones}} USING (location_id)
