-- The measurable trips whose duration and distance are those of a real ride.
FROM {{measurable_trips}} WHERE trip_distance <= 100 AND trip_duration BETWEEN 1 AND 180
