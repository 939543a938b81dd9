"""Taxi demand and supply over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    hour,
    last_day,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
)

from lakestar.functions.numbers import sum_or_zero
from lakestar.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    hour_start,
    month_start,
    seconds_between,
)
from lakestar.operators.running import compute_hourly_balance
from lakestar.operators.temporal import asof_join, expand_hours
from lakestar.plans import views
from lakestar.specs import DROPOFF, PICKUP


def compute_hourly_demand(
    trips: DataFrame, zones: DataFrame, months: DataFrame
) -> DataFrame:
    """Count pickups and dropoffs for every zone and hour in ``months``, filling empty hours with 0."""
    counts = (
        views.explode_trip_ends(trips)
        .groupBy("location_id", hour_start("time").alias("hour_start"))
        .agg(
            *(
                count_if(col("trip_end") == trip_end).alias(f"{trip_end}s")
                for trip_end in ("pickup", "dropoff")
            )
        )
    )
    zone_months = zones.select(
        "location_id", explode(months.agg(collect_set("month")).scalar()).alias("month")
    )
    hourly_spine = expand_hours(zone_months, col("month"), add_months("month", 1)).drop(
        "month"
    )
    return hourly_spine.join(counts, ["location_id", "hour_start"], "left").fillna(
        0, ["pickups", "dropoffs"]
    )


def find_spikes(
    trips: DataFrame, months: DataFrame, factor: int = 4, min_pickups: int = 4
) -> DataFrame:
    """Find hours in ``months`` when a location's pickups reach ``factor`` times its median for that hour of the week.

    Hours with no pickups count towards the median without being materialized: they always rank last, so only the
    number of occurrences of each weekday is needed.
    """
    days = months.select(explode(sequence("month", last_day("month"))).alias("day"))
    weekday_counts = days.groupBy(weekday("day").alias("weekday")).agg(
        count("*").alias("weeks")
    )
    hourly_pickups = (
        trips.groupBy("pu_location_id", hour_start(PICKUP).alias("hour_start"))
        .agg(count("*").alias("pickups"))
        .join(months, month_start("hour_start") == col("month"), "left_semi")
        .join(weekday_counts, weekday("hour_start") == col("weekday"))
    )
    hour_of_week_window = Window.partitionBy(
        "pu_location_id", "weekday", hour("hour_start")
    )
    ranked = hourly_pickups.withColumn(
        "place", row_number().over(hour_of_week_window.orderBy(desc("pickups")))
    )
    median_rank = (col("weeks") + 1) / 2
    upper, lower = (
        F.max(when(col("place") == rank, col("pickups")).otherwise(0)).over(
            hour_of_week_window
        )
        for rank in (floor(median_rank), ceil(median_rank))
    )
    with_median = ranked.select(
        "pu_location_id",
        "hour_start",
        "pickups",
        ((upper + lower) / 2).alias("usual_pickups"),
    )
    return with_median.filter(
        col("pickups") >= greatest(factor * col("usual_pickups"), lit(min_pickups))
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute net flow (dropoffs minus pickups) per location and date, with the peak intraday surplus and deficit."""
    group_keys = ["location_id", "flow_date"]
    events = views.explode_trip_ends(trips).withColumn("flow_date", to_date("time"))
    measures = [F.max("change").alias("rise"), F.min("change").alias("fall")]
    return (
        compute_hourly_balance(
            events, group_keys, col("trip_end") == "dropoff", measures
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("exits").alias("pickups"),
            F.sum("entries").alias("dropoffs"),
            (F.sum("entries") - F.sum("exits")).alias("net_flow"),
            greatest(F.max(col("opening") + col("rise")), lit(0)).alias("max_surplus"),
            greatest(-F.min(col("opening") + col("fall")), lit(0)).alias("max_deficit"),
        )
    )


def count_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Compute the active trip count, peak concurrency and occupied minutes for each hour with a trip in progress.

    Each trip produces two events regardless of its duration. Hours without events are forward-filled with the last
    closing balance.
    """
    is_at_hour_start = col("time") == col("hour_start")
    remaining_seconds = HOUR - seconds_between("hour_start", "time")
    measures = [
        F.min(struct((-col("change")).alias("drop"), "time")).alias("summit"),
        bool_or(is_at_hour_start).alias("opens_with_event"),
        sum_or_zero(when(is_at_hour_start, col("exits"))).alias("just_ended"),
        F.sum((col("entries") - col("exits")) * remaining_seconds).alias(
            "added_seconds"
        ),
    ]
    balances = compute_hourly_balance(
        views.explode_trip_ends(trips), [], col("trip_end") == "pickup", measures
    )
    next_event_hour = lead("event_hour").over(Window.orderBy("event_hour"))
    spans = balances.withColumnRenamed("hour_start", "event_hour").withColumn(
        "next_event_hour", coalesce(next_event_hour, add_seconds("event_hour", HOUR))
    )
    opening = col("opening")
    max_increase = -col("summit.drop")
    closing = opening + col("entries") - col("exits")
    # The opening balance can only be the peak if no event changes it exactly at the start of the hour.
    peaks_at_event = (max_increase > 0) | col("opens_with_event")
    event_metrics = _hourly_metrics_struct(
        active=opening - col("just_ended") + col("entries"),
        peak=opening + when(peaks_at_event, max_increase).otherwise(0),
        peak_at=when(peaks_at_event, col("summit.time")).otherwise(col("hour_start")),
        seconds=opening * HOUR + col("added_seconds"),
    )
    filled_metrics = _hourly_metrics_struct(
        active=closing, peak=closing, peak_at=col("hour_start"), seconds=closing * HOUR
    )
    metrics = when(col("hour_start") == col("event_hour"), event_metrics).otherwise(
        filled_metrics
    )
    hourly_metrics = expand_hours(
        spans, col("event_hour"), col("next_event_hour")
    ).withColumn("figures", metrics)
    return hourly_metrics.select("hour_start", "figures.*").filter("active_trips > 0")


def compute_pickup_waits(trips: DataFrame, max_wait_seconds: int = HOUR) -> DataFrame:
    """Compute how often and how soon a same-vendor pickup follows a dropoff, per location and hour of day."""
    join_keys = ["vendor_id", "location_id"]
    dropoffs = trips.groupBy(
        "vendor_id",
        col("do_location_id").alias("location_id"),
        col(DROPOFF).alias("time"),
    )
    pickups = trips.select(
        "vendor_id",
        col("pu_location_id").alias("location_id"),
        col(PICKUP).alias("time"),
    )
    joined = asof_join(
        dropoffs.count(),
        pickups,
        join_keys,
        "time",
        max_wait_seconds,
        forward=True,
        strict=True,
    )
    wait_seconds = seconds_between("time", "match.time")
    matched_count = sum_or_zero(when(wait_seconds.isNotNull(), col("count")))
    return joined.groupBy("location_id", hour("time").alias("hour_of_day")).agg(
        F.sum("count").alias("dropoffs"),
        matched_count.alias("matched_dropoffs"),
        try_divide(F.sum(wait_seconds * col("count")), matched_count).alias(
            "avg_wait_seconds"
        ),
    )


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a gap-filled hourly time series of pickups and dropoffs per zone for the delivered months."""
    months = views.read_delivered_months(spark, data_dir)
    return compute_hourly_demand(
        views.trips(spark, data_dir), views.read_zones(spark, data_dir), months
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours in which a location had several times its median pickups, such as after a large event."""
    return find_spikes(
        views.trips(spark, data_dir), views.read_delivered_months(spark, data_dir)
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's daily taxi surplus and deficit from the running balance of dropoffs and pickups."""
    return compute_net_flow(views.trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report citywide peak concurrent trips and occupied taxi minutes per hour."""
    return count_trips_in_progress(views.trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the wait between a dropoff and the same vendor's next pickup at that location."""
    return compute_pickup_waits(views.trips(spark, data_dir))


def _hourly_metrics_struct(
    active: Column, peak: Column, peak_at: Column, seconds: Column
) -> Column:
    return struct(
        active.alias("active_trips"),
        peak.alias("peak_trips"),
        peak_at.alias("peak_at"),
        (seconds / MINUTE).alias("occupied_minutes"),
    )
