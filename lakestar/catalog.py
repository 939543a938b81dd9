"""Registry of jobs, grouped by area. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakestar.analytics import (
    anomalies,
    estimates,
    fares,
    fleet,
    network,
    predictions,
    rhythms,
)
from lakestar.plans import (
    bronze,
    codes,
    corrections,
    dimensions,
    gold,
    incremental,
    ingest,
    instants,
    refresh,
    repair,
    silver,
    upkeep,
)
from lakestar.quality import (
    deliveries,
    integrity,
    keys,
    near_duplicates,
    overlap,
    profile,
    rejects,
    releases,
    sampling,
    vendors,
)
from lakestar.reports import demand, payments, restatements, revenue, routes
from lakestar.streaming import feed, monitors, outages, trips

Job = Callable[[SparkSession, str], DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "Layers": (
        bronze.bronze_trips,
        bronze.bronze_locations,
        silver.silver_trips,
        silver.silver_locations,
        gold.dim_location,
        gold.fact_trip,
        refresh.gold_star_build,
        refresh.trips_raw_to_silver,
        refresh.locations_raw_to_silver,
        refresh.full_refresh,
        codes.dim_date,
        codes.dim_trip_codes,
    ),
    "Formats and layouts": (
        ingest.ingest_trips_csv,
        ingest.ingest_trips_json,
        ingest.ingest_mixed_formats,
        bronze.bronze_schema_evolution,
        incremental.legacy_trips_backfill,
        instants.trip_times_to_utc,
        refresh.layer_format_refresh,
    ),
    "Keeping tables current": (
        incremental.fact_monthly_load,
        corrections.silver_trips_upsert,
        corrections.trip_change_feed,
        corrections.daily_summary_refresh,
        dimensions.dim_location_upsert,
        dimensions.dim_location_history,
        dimensions.dim_location_inferred_members,
        repair.fact_location_repair,
        upkeep.lake_maintenance_cycle,
        upkeep.trip_file_withdrawal,
    ),
    "Streams": (
        feed.stream_bronze_ingest,
        trips.stream_silver_trips,
        trips.stream_fact_upsert,
        trips.stream_refund_matching,
        monitors.stream_zone_demand_windows,
        monitors.stream_zone_busy_periods,
        monitors.stream_vendor_health,
        outages.stream_feed_outages,
    ),
    "Quality": (
        deliveries.csv_schema_inference,
        deliveries.json_field_inventory,
        deliveries.cast_failure_report,
        rejects.trip_quarantine,
        rejects.trip_rule_violations,
        rejects.layer_reconciliation,
        keys.duplicate_trip_keys,
        keys.trip_sk_collisions,
        keys.unmatched_locations,
        keys.late_trip_report,
        near_duplicates.near_duplicate_trip_groups,
        profile.raw_trip_profile,
        profile.monthly_distribution_drift,
        vendors.fare_total_mismatches,
        vendors.vendor_reporting_gaps,
        sampling.stratified_trip_sample,
        overlap.delivery_overlap,
        releases.zone_release_changes,
        integrity.star_integrity_checks,
    ),
    "Reports": (
        revenue.revenue_rollup,
        revenue.revenue_by_zone_as_of,
        revenue.revenue_deciles,
        revenue.zone_rolling_revenue,
        revenue.zone_month_over_month,
        revenue.congestion_fee_before_after,
        restatements.revenue_restatements,
        restatements.reversed_trip_balances,
        payments.vendor_payment_rate_cube,
        payments.daily_payment_mix,
        payments.charge_breakdown,
        payments.tipping_by_distance_band,
        routes.borough_flow_matrix,
        routes.route_statistics,
        routes.top_destinations_per_zone,
        routes.airport_traffic,
        routes.weekday_hour_speeds,
        routes.shareable_trips,
        routes.fare_outliers,
        demand.zone_hourly_demand,
        demand.demand_spikes,
        demand.zone_net_flow,
        demand.peak_trips_in_progress,
        demand.next_pickup_wait,
    ),
    "Analytics": (
        estimates.approx_duration_quantiles,
        estimates.approx_distinct_trips,
        estimates.approx_heavy_routes,
        network.zone_pagerank,
        network.zone_travel_times,
        network.zone_communities,
        fleet.cab_shift_reconstruction,
        fares.fare_regression,
        predictions.trip_duration_model,
        predictions.tip_propensity_model,
        rhythms.zone_demand_forecast,
        rhythms.zone_profile_clusters,
        anomalies.trip_anomaly_scores,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}

# Tables that can be updated from the streaming feed, keyed by their path in the lake.
LIVE_TABLES: dict[str, feed.LiveTable] = {
    table.name: table
    for table in (
        trips.LIVE_SILVER_TRIPS,
        trips.LIVE_REFUNDS,
        monitors.LIVE_DEMAND_WINDOWS,
        monitors.LIVE_BUSY_PERIODS,
        monitors.LIVE_VENDOR_HEALTH,
    )
}
