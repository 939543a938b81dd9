WITH months AS (
    SELECT pu_location_id, CAST(date_trunc('month', trip_date) AS DATE) AS trip_month, count(*) AS trip_count,
        sum(total_amount) AS revenue
    FROM {{measurable_trips}}
    GROUP BY ALL)
SELECT this.*, coalesce(previous.trip_count, 0) AS previous_trips, coalesce(previous.revenue, 0) AS previous_revenue,
    this.revenue / nullif(previous.revenue, 0) AS revenue_ratio,
    this.trip_count / sum(this.trip_count) OVER (PARTITION BY this.trip_month) AS month_share
FROM months AS this
LEFT JOIN months AS previous
    ON previous.pu_location_id = this.pu_location_id AND previous.trip_month + INTERVAL 1 MONTH = this.trip_month
