"""Detect trips that pass validation but are outliers within their peer group, such as meter faults and fraud."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    rint,
    signum,
    sqrt,
    struct,
    when,
)

from lakestar.functions.numbers import is_finite, log_scale_bucket
from lakestar.operators.lookup import broadcast_if_small
from lakestar.operators.quantiles import exact_quantiles
from lakestar.operators.rules import all_of
from lakestar.plans import views
from lakestar.session import run_concurrently
from lakestar.sources.scratch import materialize
from lakestar.specs import CHARGES, CORE_MEASURES, ROUTE, TRIP_KEY

# Lower bound on each signal's spread within a peer group. Many peers have identical values (e.g. flat fares), so
# even a tiny deviation would otherwise produce an unbounded z-score.
MIN_SPREADS = {
    "distance": 0.3,
    "pace": 0.2,
    "fare": 0.15,
    "tip": 0.15,
    "charges": 0.5,
    "unexplained_total": 0.5,
}

# Peer group keys and their signals, in fallback order. Each signal uses the first group with enough trips.
PEER_GROUP_SIGNALS = (
    (ROUTE, ("distance",)),
    (("tariff", "band"), ("pace", "fare", "charges")),
    (("tariff",), tuple(MIN_SPREADS)),
)
MIN_PEERS = 10

# All longer trips share the last distance band, so extreme outliers do not form their own peer group.
MAX_DISTANCE_BAND_MILES = 16.0

# The interquartile range of a normal distribution, in standard deviations.
IQR_IN_SIGMAS = 1.349

ANOMALY_THRESHOLD = 6.0

# The z-score assigned when distance, fare or total is NaN or infinite. No other signal can be scored for such a trip.
NON_FINITE_Z_SCORE = 1_000.0


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return one row per trip with a robust z-score for each signal.

    Each z-score is the deviation from the peer median divided by the normalized IQR, or 0 if there are too few peers.
    Both statistics are robust to outliers. ``anomaly_score`` is the L2 norm of the z-scores, and ``main_signal`` is
    the signal with the largest absolute z-score.
    """
    rows = materialize(_compute_signals(trips))
    peer_stats = run_concurrently(
        rows.sparkSession,
        *(partial(_compute_peer_quartiles, rows, *spec) for spec in PEER_GROUP_SIGNALS),
    )
    joined = rows
    z_exprs = {signal: [] for signal in MIN_SPREADS}
    for level, ((group_cols, signals), quartiles) in enumerate(
        zip(PEER_GROUP_SIGNALS, peer_stats)
    ):
        joined = joined.join(
            quartiles.withColumnRenamed("peers", f"peers_{level}"),
            list(group_cols),
            "left",
        )
        for signal in signals:
            z_exprs[signal].append(_z_score(signal, col(f"peers_{level}")))
    z_exprs["not_finite"] = [when(~col("is_measurable"), NON_FINITE_Z_SCORE)]
    z_scores = (
        coalesce(*candidates, lit(0.0)).alias(f"{signal}_z")
        for signal, candidates in z_exprs.items()
    )
    score = sqrt(sum(col(f"{signal}_z") ** 2 for signal in z_exprs))
    main_signal = greatest(
        *(struct(F.abs(f"{signal}_z"), lit(signal).alias("name")) for signal in z_exprs)
    )
    return joined.select(
        *TRIP_KEY, "trip_duration", *CORE_MEASURES, *z_scores
    ).withColumns(
        {
            "anomaly_score": score,
            "main_signal": main_signal["name"],
            "is_anomaly": score > ANOMALY_THRESHOLD,
        }
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid trip for anomalous combinations of distance, duration, fare and charges."""
    return score_anomalies(views.trips(spark, data_dir))


def _compute_signals(trips: DataFrame) -> DataFrame:
    """Compute log-scale signals, quantized to one-percent steps to keep each peer group's histogram small."""
    miles = col("trip_distance")
    fare = col("fare_amount")
    tip = col("tip_amount")
    charges = sum(col(name) for name in CHARGES if name != "tip_amount")
    signals = {
        "distance": log(miles),
        "pace": log(col("trip_duration") + 0.1) - log(miles),
        "fare": log1p(fare) - log1p(miles),
        "tip": _signed_log(tip / (fare + 1)),
        "charges": _signed_log(charges),
        "unexplained_total": _signed_log(col("total_amount") - fare - tip - charges),
    }
    is_measurable = all_of(map(is_finite, CORE_MEASURES))
    return trips.withColumn(
        "banded_miles", least(miles, lit(MAX_DISTANCE_BAND_MILES))
    ).select(
        *TRIP_KEY,
        "trip_duration",
        *CORE_MEASURES,
        coalesce("rate_code_id", lit(-1)).alias("tariff"),
        log_scale_bucket("banded_miles", 2).alias("band"),
        is_measurable.alias("is_measurable"),
        *(
            when(is_measurable, rint(value * 100) / 100).alias(name)
            for name, value in signals.items()
        ),
    )


def _signed_log(amount: Column) -> Column:
    # Cap the magnitude so that an infinite charge cannot produce NaN quartiles for its peer group.
    return signum(nanvl(amount, lit(1.0))) * least(log1p(F.abs(amount)), lit(100.0))


def _compute_peer_quartiles(
    rows: DataFrame, group_cols: Sequence[str], signals: Sequence[str]
) -> DataFrame:
    specs = {
        f"{signal}_q{quartile}": (signal, quartile / 4)
        for signal in signals
        for quartile in (1, 2, 3)
    }
    quartiles = exact_quantiles(rows.filter("is_measurable"), group_cols, specs).filter(
        col("row_count") >= MIN_PEERS
    )
    return broadcast_if_small(
        materialize(quartiles.select(*group_cols, struct(*specs).alias("peers")))
    )


def _z_score(signal: str, peers: Column) -> Column:
    spread = greatest(
        (peers[f"{signal}_q3"] - peers[f"{signal}_q1"]) / IQR_IN_SIGMAS,
        lit(MIN_SPREADS[signal]),
    )
    return (col(signal) - peers[f"{signal}_q2"]) / spread
