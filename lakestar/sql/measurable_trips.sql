-- The silver trips with a finite distance, fare and total.
FROM {{trips}} WHERE isfinite(trip_distance) AND isfinite(fare_amount) AND isfinite(total_amount)
