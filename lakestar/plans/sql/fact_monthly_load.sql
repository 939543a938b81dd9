FROM {{fact_trip}}
