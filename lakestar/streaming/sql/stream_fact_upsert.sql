WITH silver AS {{corrected_trips}}, dimension AS {{dim_location}}
FROM {{fact_form}}
