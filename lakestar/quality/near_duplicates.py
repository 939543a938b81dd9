"""Detect trips resent with slightly shifted timestamps, which exact-match deduplication misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from lakestar.operators.proximity import group_nearby_rows
from lakestar.plans import views
from lakestar.specs import DROPOFF, PICKUP, ROUTE, TRIP_KEY

# Measures that must match exactly for trips with similar timestamps to count as near duplicates.
EXACT_MATCH_MEASURES = ("trip_distance", "total_amount")


def group_near_duplicates(trips: DataFrame, within_seconds: int = 5) -> DataFrame:
    """Return one row per trip in a chain of near duplicates, flagging each chain's earliest trip as ``is_keeper``."""
    candidates = views.filter_finite_trips(trips).select(
        *TRIP_KEY, *EXACT_MATCH_MEASURES
    )
    groups = group_nearby_rows(
        candidates,
        ["vendor_id", *ROUTE, *EXACT_MATCH_MEASURES],
        [PICKUP, DROPOFF],
        within_seconds,
    )
    return groups.select(
        *TRIP_KEY,
        col("earliest")[PICKUP].alias("keeper_pickup"),
        col("earliest")[DROPOFF].alias("keeper_dropoff"),
        "group_size",
        (struct(PICKUP, DROPOFF) == col("earliest")).alias("is_keeper"),
    )


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of matching trips whose pickup and dropoff times differ by only a few seconds."""
    return group_near_duplicates(views.trips(spark, data_dir))
