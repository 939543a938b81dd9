SELECT CAST(vendorid AS VARCHAR) AS vendor_id, received_at AS gap_start,
    coalesce(lead(received_at) OVER own_messages, max(received_at) OVER ()) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes,
    lead(received_at) OVER own_messages IS NULL AS is_open
FROM (SELECT DISTINCT vendorid, received_at FROM trip_feed WHERE vendorid IS NOT NULL)
WINDOW own_messages AS (PARTITION BY vendorid ORDER BY received_at)
QUALIFY gap_minutes > 30
