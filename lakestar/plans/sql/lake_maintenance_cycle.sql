WITH corrections AS (WITH source AS (FROM trip_corrections) FROM {{typed_rows}}),
silver AS (
    FROM {{legacy_trips_backfill}} ANTI JOIN corrections
        USING (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id)
    UNION ALL
    FROM {{corrected_trips}} SEMI JOIN corrections
        USING (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id)),
dimension AS (
    SELECT location_id, location_sk FROM {{dim_location}}
    UNION SELECT location_id, location_sk FROM {{dim_location_upsert}})
FROM {{fact_form}}
