WITH silver AS {{trips}}, dimension AS {{dim_location_upsert}}
FROM {{fact_form}}
