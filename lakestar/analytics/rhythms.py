"""Forecast demand and cluster pickup locations using their weekly and daily seasonality."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    zip_with,
)

from lakestar.functions.times import HOUR, add_seconds, is_weekend, time_bucket
from lakestar.plans import views
from lakestar.session import run_concurrently
from lakestar.sources.scratch import materialize
from lakestar.specs import PICKUP

HOURS_PER_WEEK = 168
FORECAST_START = date(2025, 11, 24)
HISTORY_WEEKS = 12

# Pseudocounts: the expected pickups at which a location's own daily or weekly pattern has the same weight as its prior.
DAILY_PRIOR = 5.0
WEEKLY_PRIOR = 100.0

KMEANS_STARTS = 4


def forecast_week(
    trips: DataFrame, start: date = FORECAST_START, history_weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Return actual and forecast pickups per location and hour for the week beginning at ``start``.

    The baseline distributes each location's volume in the preceding ``history_weeks`` by the citywide weekly profile.
    It is then adjusted for the location's own weekday or weekend profile and its own weekly profile, with shrinkage
    where counts are low.
    """
    origin = lit(start).cast("timestamp")
    in_range = (col(PICKUP) >= start - timedelta(weeks=history_weeks)) & (
        col(PICKUP) < start + timedelta(weeks=1)
    )
    hour_of_week = pmod(
        time_bucket(PICKUP, HOUR) - time_bucket(origin, HOUR), lit(HOURS_PER_WEEK)
    )
    is_history = col(PICKUP) < start
    counts = materialize(
        trips.filter(in_range)
        .groupBy("pu_location_id", hour_of_week.alias("slot"))
        .agg(
            count_if(is_history).alias("seen"),
            count_if(~is_history).alias("actual_pickups"),
        )
    )
    volumes = (
        counts.groupBy("pu_location_id")
        .agg(F.sum("seen").alias("volume"))
        .filter("volume > 0")
    )
    grid = (
        volumes.withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .join(counts, ["pu_location_id", "slot"], "left")
        .fillna(0)
        .withColumn("hour_start", add_seconds(origin, col("slot") * HOUR))
    )
    city_window = Window.partitionBy("slot")
    hour_window = Window.partitionBy(
        "pu_location_id", is_weekend("hour_start"), F.hour("hour_start")
    )
    observed = col("seen")
    expected = col("expected")
    daily_lift = (F.sum(observed).over(hour_window) + DAILY_PRIOR) / (
        F.sum(expected).over(hour_window) + DAILY_PRIOR
    )
    return (
        grid.withColumn(
            "expected",
            col("volume")
            * (F.sum(observed).over(city_window) / F.sum("volume").over(city_window)),
        )
        .withColumn("expected", expected * daily_lift)
        .withColumn(
            "expected", expected * (observed + WEEKLY_PRIOR) / (expected + WEEKLY_PRIOR)
        )
        .select(
            "pu_location_id",
            "hour_start",
            "actual_pickups",
            (expected / history_weeks).alias("forecast_pickups"),
        )
    )


def cluster_daily_profiles(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster pickup locations by hourly trip share using k-means. Each cluster's id is its lowest location id."""
    shares = array(*(count_if(col("hour") == hour) / count("*") for hour in range(24)))
    eligible_locations = (
        trips.withColumn("hour", F.hour(PICKUP))
        .groupBy("pu_location_id")
        .agg(count("*").alias("trip_count"), shares.alias("shares"))
        .filter(col("trip_count") >= min_trips)
    )
    # K-means samples initial centroids by row position, so sort to make the result independent of input order.
    profiles = materialize(eligible_locations.orderBy("pu_location_id"))
    effective_k = min(num_clusters, profiles.select("shares").distinct().count())
    assigned = (
        _assign_clusters(profiles, effective_k)
        if effective_k > 1
        else profiles.withColumn("cluster", lit(0))
    )
    centroids = assigned.groupBy("cluster").agg(
        F.min("pu_location_id").alias("cluster_id"),
        array(*(avg(col("shares")[hour]) for hour in range(24))).alias("centre"),
    )
    distance = _euclidean_distance(col("shares"), col("centre")).alias(
        "centre_distance"
    )
    return assigned.join(centroids, "cluster").select(
        "pu_location_id", "trip_count", "cluster_id", distance
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly pickups per location from the previous twelve weeks."""
    return forecast_week(views.trips(spark, data_dir))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by daily demand profile."""
    return cluster_daily_profiles(views.trips(spark, data_dir))


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence with several seeds and assign clusters using the best model.

    The best model has the most non-empty clusters, with ties broken by lowest training cost.
    """
    points = profiles.withColumn("features", array_to_vector(col("shares")))
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster",
        initSteps=num_clusters,
        tol=0.0,
        maxIter=500,
    )
    runs = (
        partial(kmeans.fit, points, {kmeans.seed: seed})
        for seed in range(KMEANS_STARTS)
    )
    models = run_concurrently(profiles.sparkSession, *runs)
    best = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return best.transform(points)


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
