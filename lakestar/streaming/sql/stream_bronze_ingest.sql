-- Without the audit columns, which differ from load to load.
SELECT DISTINCT ON (message_id) * FROM trip_feed
