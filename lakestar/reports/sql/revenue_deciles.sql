WITH placed AS (
    SELECT total_amount,
        CAST(1 + 10 * (row_number() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INT) AS decile
    FROM {{measurable_trips}})
SELECT decile, count(*) AS trip_count, min(total_amount) AS min_total, max(total_amount) AS max_total,
    sum(total_amount) AS revenue,
    sum(revenue) OVER (ORDER BY decile) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM placed
GROUP BY decile
