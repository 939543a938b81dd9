WITH silver AS {{trips}}, dimension AS {{dim_location}}
FROM {{fact_form}}
