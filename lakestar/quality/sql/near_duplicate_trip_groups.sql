WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime) AS id FROM {{measurable_trips}}),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM numbered AS a
    JOIN numbered AS b USING (vendor_id, pu_location_id, do_location_id, trip_distance, total_amount)
    WHERE a.id <> b.id
        AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 5000000
        AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 5000000),
reached AS (FROM links UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other),
chains AS (SELECT id, min(other) AS keeper_id, count(*) AS group_size FROM reached GROUP BY id)
SELECT trip.vendor_id, trip.tpep_pickup_datetime, trip.tpep_dropoff_datetime, trip.pu_location_id, trip.do_location_id,
    keeper.tpep_pickup_datetime AS keeper_pickup, keeper.tpep_dropoff_datetime AS keeper_dropoff, group_size,
    trip.id = keeper_id AS is_keeper
FROM chains
JOIN numbered AS trip USING (id)
JOIN numbered AS keeper ON keeper.id = keeper_id
