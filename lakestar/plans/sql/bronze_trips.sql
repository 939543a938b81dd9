-- Without the audit columns, which differ from load to load.
FROM raw_trips
