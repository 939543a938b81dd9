-- A wall time is read with the offsets of the day before and the day after; a reading is real if it converts back.
WITH trip_keys AS (
    SELECT DISTINCT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id
    FROM {{judged_raw_rows}}
    WHERE has_key),
readings AS (
    SELECT wall,
        [timezone('UTC', timezone('America/New_York', wall + shift)) - shift
            FOR shift IN [-INTERVAL 24 HOUR, INTERVAL 24 HOUR]] AS guesses,
        [guess FOR guess IN guesses IF timezone('America/New_York', timezone('UTC', guess)) = wall] AS instants,
        coalesce(list_min(instants), guesses[1]) AS earlier, coalesce(list_max(instants), guesses[1]) AS later
    FROM (SELECT DISTINCT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS wall FROM trip_keys))
SELECT trip_keys.*, pickup.earlier AS pickup_utc,
    if(dropoff.earlier < pickup.earlier, dropoff.later, dropoff.earlier) AS dropoff_utc,
    (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60 AS wall_minutes,
    (floor(epoch(dropoff_utc)) - floor(epoch(pickup_utc))) / 60 AS true_minutes
FROM trip_keys
JOIN readings AS pickup ON pickup.wall = tpep_pickup_datetime
JOIN readings AS dropoff ON dropoff.wall = tpep_dropoff_datetime
