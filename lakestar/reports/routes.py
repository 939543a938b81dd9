"""Origin-destination reports on trip volume, speed and fares."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    hour,
    isnotnull,
    lit,
    row_number,
    stddev_samp,
    weekday,
    when,
)

from lakestar.functions.numbers import (
    round_to_cents,
    floor_div,
    share_of_total,
    sum_or_zero,
)
from lakestar.functions.times import MINUTE
from lakestar.operators.lookup import broadcast_if_small, look_up
from lakestar.operators.quantiles import exact_quantiles
from lakestar.operators.temporal import count_neighbours
from lakestar.plans import views
from lakestar.reports.measures import revenue, speed_mph, trip_count
from lakestar.sources.scratch import materialize
from lakestar.specs import PICKUP, ROUTE, TRIP_KEY

AIRPORT_SERVICE_ZONE = "Airfield"

# Prevents floating-point error from flagging a fare that lies exactly on an IQR fence.
FENCE_TOLERANCE = 0.001


def compute_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and average distance per borough pair. Unmatched locations get a null borough."""
    route_totals = (
        views.filter_finite_trips(trips)
        .groupBy(*ROUTE)
        .agg(trip_count(), revenue(), F.sum("trip_distance").alias("miles"))
    )
    flows = (
        _with_zone_attribute(route_totals, zones, "borough")
        .groupBy("pu_borough", "do_borough")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("revenue").alias("revenue"),
            (F.sum("miles") / F.sum("trip_count")).alias("avg_distance"),
        )
    )
    return flows.withColumn("origin_share", share_of_total("trip_count", "pu_borough"))


def describe_routes(trips: DataFrame) -> DataFrame:
    """Compute exact median duration, distance and fare per route, plus the p90 and standard deviation of duration."""
    finite_trips = views.filter_finite_trips(trips)
    quantile_specs = {
        "median_minutes": ("trip_duration", 0.5),
        "p90_minutes": ("trip_duration", 0.9),
        "median_distance": ("trip_distance", 0.5),
        "median_fare": ("fare_amount", 0.5),
    }
    route_stats = finite_trips.groupBy(*ROUTE).agg(
        trip_count(), stddev_samp("trip_duration").alias("stddev_minutes")
    )
    columns = [
        "trip_count",
        "median_minutes",
        "p90_minutes",
        "stddev_minutes",
        "median_distance",
        "median_fare",
    ]
    return route_stats.join(
        exact_quantiles(finite_trips, ROUTE, quantile_specs), list(ROUTE)
    ).select(*ROUTE, *columns)


def find_top_destinations(
    trips: DataFrame, zones: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` most frequent dropoff zones per pickup zone, breaking ties by lowest location ID."""
    route_counts = _with_zone_attribute(
        trips.groupBy(*ROUTE).agg(trip_count()), zones, "zone"
    ).dropna()
    rank_window = Window.partitionBy("pu_location_id").orderBy(
        desc("trip_count"), "do_location_id"
    )
    ranked = route_counts.select(
        "pu_location_id",
        "pu_zone",
        row_number().over(rank_window).alias("dest_rank"),
        "do_location_id",
        "do_zone",
        "trip_count",
        share_of_total("trip_count", "pu_location_id").alias("trip_share"),
    )
    return ranked.filter(col("dest_rank") <= top_n)


def count_airport_trips(
    trips: DataFrame, zones: DataFrame, service_zone: str = AIRPORT_SERVICE_ZONE
) -> DataFrame:
    """Aggregate trips, average total and airport fees by airport, trip end (pickup or dropoff) and its hour of day."""
    airports = zones.filter(col("service_zone") == service_zone).select(
        "location_id", col("zone").alias("airport")
    )
    hourly_totals = (
        views.explode_trip_ends(
            views.filter_finite_trips(trips), "total_amount", "airport_fee"
        )
        .groupBy("location_id", "trip_end", hour("time").alias("hour_of_day"))
        .agg(
            trip_count(),
            avg("total_amount").alias("avg_total"),
            round_to_cents(F.sum("airport_fee")).alias("airport_fees"),
        )
    )
    return airports.join(hourly_totals, "location_id")


def compute_weekly_speeds(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute speed per pickup borough, weekday (Monday is 1) and hour, and its ratio to the borough average."""
    location_totals = (
        views.filter_plausible_trips(trips)
        .groupBy(
            "pu_location_id",
            (weekday(PICKUP) + 1).alias("day_of_week"),
            hour(PICKUP).alias("hour_of_day"),
        )
        .agg(
            trip_count(),
            F.sum("trip_distance").alias("miles"),
            F.sum("trip_duration").alias("minutes"),
        )
    )
    borough_totals = (
        look_up(
            location_totals,
            zones,
            "pu_location_id",
            "location_id",
            {"borough": "borough"},
        )
        .groupBy("borough", "day_of_week", "hour_of_day")
        .agg(*(F.sum(name).alias(name) for name in ("trip_count", "miles", "minutes")))
    )
    borough_window = Window.partitionBy("borough")
    speed = speed_mph(col("miles"), col("minutes"))
    borough_speed = speed_mph(
        F.sum("miles").over(borough_window), F.sum("minutes").over(borough_window)
    )
    return borough_totals.withColumns(
        {"speed_mph": speed, "speed_index": speed / borough_speed}
    ).drop("miles", "minutes")


def count_shareable_trips(
    trips: DataFrame, max_gap_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Count pairs of trips with close pickup times and the trips involved per route, without materializing pairs."""
    row_count = col("count")
    neighbour_count = col("neighbours")
    route_counts = (
        count_neighbours(trips, ROUTE, PICKUP, max_gap_seconds)
        .groupBy(*ROUTE)
        .agg(
            F.sum(row_count).alias("trip_count"),
            floor_div(F.sum(row_count * neighbour_count), lit(2)).alias("pair_count"),
            sum_or_zero(when(neighbour_count > 0, row_count)).alias("shareable_count"),
        )
    )
    return route_counts.withColumn(
        "shareable_share", col("shareable_count") / col("trip_count")
    )


def find_fare_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` interquartile ranges outside their route's quartiles."""
    fares = materialize(
        views.filter_finite_trips(trips).select(*TRIP_KEY, "fare_amount")
    )
    quartiles = exact_quantiles(
        fares, ROUTE, {"q1": ("fare_amount", 0.25), "q3": ("fare_amount", 0.75)}
    )
    eligible_routes = broadcast_if_small(
        materialize(quartiles.filter(col("row_count") >= min_trips))
    )
    fare = col("fare_amount")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1) + FENCE_TOLERANCE
    side = when(fare < q1 - margin, "low").when(fare > q3 + margin, "high")
    return (
        fares.join(eligible_routes, list(ROUTE))
        .select(
            *TRIP_KEY,
            fare,
            side.alias("side"),
            col("row_count").alias("route_trips"),
            q1,
            q3,
        )
        .filter(isnotnull("side"))
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue for each pair of pickup and dropoff boroughs."""
    return compute_borough_flows(
        views.trips(spark, data_dir), views.read_zones(spark, data_dir)
    )


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and p90 travel times, median distance and median fare for each route."""
    return describe_routes(views.trips(spark, data_dir))


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most frequent destinations from each pickup zone, with their share of its trips."""
    return find_top_destinations(
        views.trips(spark, data_dir), views.read_zones(spark, data_dir)
    )


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips to and from each airport by hour of day, with fares and airport fees."""
    return count_airport_trips(
        views.trips(spark, data_dir), views.read_zones(spark, data_dir)
    )


def weekday_hour_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic speed by pickup borough, weekday and hour, as a measure of congestion."""
    return compute_weekly_speeds(
        views.trips(spark, data_dir), views.read_zones(spark, data_dir)
    )


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips on each route could have been shared with another departing within five minutes."""
    return count_shareable_trips(views.trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips whose fare is an outlier for their route."""
    return find_fare_outliers(views.trips(spark, data_dir))


def _with_zone_attribute(
    routes: DataFrame, zones: DataFrame, attribute: str
) -> DataFrame:
    for prefix in ("pu", "do"):
        routes = look_up(
            routes,
            zones,
            f"{prefix}_location_id",
            "location_id",
            {attribute: f"{prefix}_{attribute}"},
        )
    return routes
