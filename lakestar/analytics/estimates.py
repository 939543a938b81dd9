"""Approximate aggregations over raw trips.

Each task builds a bounded-size sketch per group, so input rows are never shuffled.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    split,
    struct,
    xxhash64,
)

from lakestar.functions.times import minutes_between, month_start
from lakestar.operators.rules import drop_null_rows
from lakestar.plans import views
from lakestar.plans.lake import Lake
from lakestar.plans.silver import with_trip_date
from lakestar.specs import DROPOFF, PICKUP, ROUTE, TRIP_KEY, TRIPS

DURATION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB.
HLL_PRECISION = 14

# A single task merges all sketches for a group, so cap the input partitions to bound the sketch count on large inputs.
MAX_SKETCHING_TASKS = 20_000


def estimate_duration_quantiles(
    typed_trips: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate duration quantiles within ``rank_error``, per pickup location and citywide (null location id)."""
    trips = _prepare_sketch_input(typed_trips, ["pu_location_id"]).filter(
        TRIPS.rules["time_order"]
    )
    # Merging many sketches can exceed their nominal error, so use four times the required accuracy.
    accuracy = ceil(4 / rank_error)
    estimates = percentile_approx(
        minutes_between(PICKUP, DROPOFF), [*DURATION_QUANTILES.values()], accuracy
    )
    return trips.rollup("pu_location_id").agg(
        count("*").alias("row_count"),
        *(estimates[i].alias(name) for i, name in enumerate(DURATION_QUANTILES)),
    )


def build_daily_sketches(typed_trips: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of trip keys and routes per pickup date, skipping incomplete keys."""
    return (
        with_trip_date(_prepare_sketch_input(typed_trips, TRIP_KEY))
        .groupBy("trip_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*TRIP_KEY), HLL_PRECISION).alias("trips"),
            hll_sketch_agg(xxhash64(*ROUTE), HLL_PRECISION).alias("routes"),
        )
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per day, per month and overall, using only the daily sketches."""
    starts = {
        "day": col("trip_date"),
        "month": month_start("trip_date"),
        "total": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"distinct_{name}")
                for name in ("trips", "routes")
            ),
        )
    )


def estimate_heavy_routes(
    typed_trips: DataFrame, support: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find the heavy-hitter routes in each monthly file.

    The result includes every route with a row share of at least ``support`` and none below ``support - error``.
    A frequent-items sketch with m counters is off by at most 3.5/m of the rows. It is sized to stay within half of
    ``error``, so a threshold halfway between the two bounds satisfies both.
    """
    num_counters = ceil(2 * 3.5 / error)
    max_routes = ceil(1 / (support - error))
    top_routes = call_function(
        "approx_top_k", concat_ws(" ", *ROUTE), lit(max_routes), lit(num_counters)
    )
    trips = _prepare_sketch_input(typed_trips, ROUTE)
    file_stats = trips.groupBy("file_month").agg(
        count("*").alias("file_rows"), top_routes.alias("top")
    )
    routes = file_stats.select("*", inline("top")).filter(
        col("count") >= (support - error / 2) * col("file_rows")
    )
    route_cols = (
        split("item", " ")[i].cast("int").alias(name) for i, name in enumerate(ROUTE)
    )
    return routes.select(
        "file_month", *route_cols, "file_rows", col("count").alias("estimated_rows")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail trip durations per pickup location and citywide."""
    return estimate_duration_quantiles(views.read_typed_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sketches to the gold layer, then estimate distinct trips and routes from the stored sketches."""
    sketch_table = Lake(spark).table("gold/daily_sketches")
    sketch_table.overwrite(
        build_daily_sketches(views.read_typed_trips(spark, data_dir))
    )
    return estimate_distinct_counts(sketch_table.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent routes per monthly file, with counts accurate to 0.1 percent of the file's rows."""
    return estimate_heavy_routes(
        views.read_typed_trips(spark, data_dir, keep=["file_month"])
    )


def _prepare_sketch_input(
    typed_trips: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    return drop_null_rows(typed_trips, required_cols).coalesce(MAX_SKETCHING_TASKS)
