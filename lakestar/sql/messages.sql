-- Each message of the feed once, typed and judged.
WITH source AS (SELECT DISTINCT ON (message_id) *, message_id AS tie_break FROM trip_feed), typed AS {{typed_rows}}
FROM {{judged_rows}}
