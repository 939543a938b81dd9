"""Stratified sampling of trips for manual audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, conv, lit, substring

from lakestar.functions.numbers import ceil_div
from lakestar.operators.running import running_total
from lakestar.plans import views
from lakestar.plans.gold import trip_sk
from lakestar.specs import TRIP_KEY

# The leading hex digits of trip_sk split each location's trips into 4,096 ordered blocks of similar size.
BLOCK_DIGITS = 3


def sample_per_location(trips: DataFrame, sampling_interval: int = 100) -> DataFrame:
    """Sample the first ceil(n / ``sampling_interval``) of each pickup location's n trips by ``trip_sk``, with weights.

    Ordering by the hash is pseudorandom but deterministic, so every run selects the same trips. Only the blocks that
    contribute to the sample are sorted.
    """
    keyed = trips.select(trip_sk(), *TRIP_KEY, "total_amount")
    sample_size = ceil_div(col("group_weight"), lit(sampling_interval))
    block = conv(substring("trip_sk", 1, BLOCK_DIGITS), 16, 10).cast("int")
    order_by = ["trip_sk", "do_location_id"]
    ranked = running_total(
        keyed,
        ["pu_location_id"],
        order_by,
        block,
        lit(1),
        col("block_offset") < sample_size,
    )
    sampled = ranked.filter(col("weight_before") < sample_size)
    return sampled.select(
        *keyed.columns, (col("group_weight") / sample_size).alias("sample_weight")
    )


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of trips that covers every pickup location."""
    return sample_per_location(views.trips(spark, data_dir))
