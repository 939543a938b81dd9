"""Incremental aggregates over the feed. New messages are merged into the stored rows without rereading old ones."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    col,
    collect_set,
    datediff,
    exists,
    flatten,
    lit,
    size,
    to_date,
    when,
    window,
)

from lakestar.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    hour_start,
    seconds_between,
    time_bucket,
)
from lakestar.operators.rules import violates, is_valid_row
from lakestar.operators.temporal import sessionize_intervals
from lakestar.plans import views
from lakestar.sources.scratch import materialize_with_metrics
from lakestar.sources.tables import NULL_PARTITION, Backlog, Table
from lakestar.specs import DROPOFF, PICKUP, TRIPS
from lakestar.streaming.feed import LiveTable, replay_feed, typed_messages

DEMAND_WINDOW = "60 minutes"
DEMAND_SLIDE = "15 minutes"
LATE_AFTER_SECONDS = HOUR
BUSY_GAP_SECONDS = 10 * MINUTE


def update_demand_windows(messages: Table, windows: Table) -> None:
    """Aggregate new valid messages into the sliding windows that contain their pickup time."""
    backlog = messages.backlog_of(windows)
    pickups = views.filter_finite_trips(
        typed_messages(backlog.rows).filter(is_valid_row(TRIPS))
    )
    increments = pickups.withColumn(
        "window", window(PICKUP, DEMAND_WINDOW, DEMAND_SLIDE)
    ).select(
        "pu_location_id",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        to_date("window.start").alias("window_date"),
        lit(1).alias("pickups"),
        col("total_amount").alias("revenue"),
        col("trip_distance").alias("distance"),
    )
    _merge_aggregates(
        windows,
        increments,
        {"pickups": F.sum, "revenue": F.sum, "distance": F.sum},
        backlog,
    )


def update_vendor_health(messages: Table, health: Table) -> None:
    """Aggregate new messages into the health metrics by vendor and hour received."""
    backlog = messages.backlog_of(health)
    delay = when(is_valid_row(TRIPS), seconds_between(DROPOFF, "received_at"))
    increments = typed_messages(backlog.rows).select(
        "vendor_id",
        hour_start("received_at").alias("hour_start"),
        to_date("received_at").alias("received_date"),
        lit(1).alias("messages"),
        violates(is_valid_row(TRIPS)).cast("int").alias("invalid_messages"),
        when(delay > LATE_AFTER_SECONDS, 1).otherwise(0).alias("late_messages"),
        delay.alias("max_delay_seconds"),
    )
    agg_funcs = {
        "messages": F.sum,
        "invalid_messages": F.sum,
        "late_messages": F.sum,
        "max_delay_seconds": F.max,
    }
    _merge_aggregates(health, increments, agg_funcs, backlog)


def update_busy_periods(messages: Table, periods: Table) -> None:
    """Extend, merge or create busy periods from the new valid pickups.

    Periods are partitioned by end date. A table property tracks the longest period in days, which bounds the
    partitions that a new pickup can affect.
    """
    backlog = messages.backlog_of(periods)
    affected_dates, longest_days = set(backlog.partitions), periods.properties().get(
        "longest_days", 0
    )
    # Buckets are as wide as the session gap, so pickups in the same bucket always belong to the same period.
    intervals = (
        typed_messages(backlog.rows)
        .filter(is_valid_row(TRIPS))
        .groupBy("pu_location_id", time_bucket(PICKUP, BUSY_GAP_SECONDS).alias("block"))
        .agg(*_period_measures(PICKUP, PICKUP, lit(1), array("vendor_id")))
        .drop("block")
    )
    if periods.exists():
        days = [
            date.fromisoformat(partition)
            for partition in affected_dates - {NULL_PARTITION}
        ]
        end_ordinals = {
            day.toordinal() + offset
            for day in days
            for offset in range(-1, longest_days + 2)
        }
        end_dates = {
            date.fromordinal(day).isoformat()
            for day in end_ordinals
            if 1 <= day <= date.max.toordinal()
        }
        affected_dates |= periods.partitions_of(
            _filter_periods_near_dates(periods.read(end_dates), affected_dates)
        )
        intervals = intervals.unionByName(periods.read(affected_dates).drop("end_date"))
    merged = (
        sessionize_intervals(
            intervals,
            ["pu_location_id"],
            "first_pickup",
            "last_pickup",
            BUSY_GAP_SECONDS,
        )
        .groupBy("pu_location_id", "run")
        .agg(
            *_period_measures(
                "first_pickup", "last_pickup", col("pickups"), col("vendors")
            )
        )
    )
    updated = merged.drop("run").withColumn("end_date", to_date("last_pickup"))
    updated, metrics = materialize_with_metrics(
        updated, days=F.max(datediff("last_pickup", "first_pickup"))
    )
    properties = {
        **backlog.receipt,
        "longest_days": max(longest_days, metrics["days"] or 0),
    }
    periods.replace_partitions(updated, affected_dates, properties)


LIVE_DEMAND_WINDOWS = LiveTable(
    "gold/demand_windows", "window_date", update_demand_windows
)
LIVE_VENDOR_HEALTH = LiveTable(
    "gold/vendor_health", "received_date", update_vendor_health
)
LIVE_BUSY_PERIODS = LiveTable("gold/busy_periods", "end_date", update_busy_periods)


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return pickups and revenue per location in one-hour windows sliding every 15 minutes."""
    windows = replay_feed(spark, data_dir, LIVE_DEMAND_WINDOWS)
    return windows.withColumn("avg_distance", col("distance") / col("pickups")).drop(
        "distance", "window_date"
    )


def stream_vendor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return hourly metrics per vendor: volume, invalid records and late messages."""
    return replay_feed(spark, data_dir, LIVE_VENDOR_HEALTH).drop("received_date")


def stream_zone_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the busy periods (pickup sessions) per location, including those still open."""
    periods = replay_feed(spark, data_dir, LIVE_BUSY_PERIODS)
    return periods.withColumn("vendor_count", size("vendors").cast("bigint")).drop(
        "vendors", "end_date"
    )


def _merge_aggregates(
    table: Table,
    increments: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    backlog: Backlog,
) -> None:
    affected_dates = table.partitions_of(increments)
    combined = (
        increments.unionByName(table.read(affected_dates))
        if table.exists()
        else increments
    )
    group_cols = [name for name in increments.columns if name not in agg_funcs]
    aggregated = combined.groupBy(*group_cols).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    table.replace_partitions(aggregated, affected_dates, backlog.receipt)


def _period_measures(
    start_col: str, end_col: str, pickups: Column, vendors: Column
) -> list[Column]:
    return [
        F.min(start_col).alias("first_pickup"),
        F.max(end_col).alias("last_pickup"),
        F.sum(pickups).alias("pickups"),
        array_sort(array_distinct(flatten(collect_set(vendors)))).alias("vendors"),
    ]


def _filter_periods_near_dates(periods: DataFrame, dates: set[str]) -> DataFrame:
    """Return the periods that a pickup on any of the given dates could belong to."""
    start = to_date(add_seconds("first_pickup", -BUSY_GAP_SECONDS))
    end = to_date(add_seconds("last_pickup", BUSY_GAP_SECONDS))
    return periods.filter(
        exists(
            lit(sorted(dates)).try_cast("array<date>"),
            lambda day: day.between(start, end),
        )
    )
