"""Reconstruct plausible cab shifts from trips that have no vehicle id.

Each cab belongs to one vendor and operates within one twelve-hour period. Dropoffs are matched to pickups in three
passes: first within the same location, then by driving empty via a stand (the busiest nearby location), and finally
via a more distant stand. Every unmatched pickup starts a new shift.

Shifts never span vendors or periods, so trips are shuffled once into buckets on that key, and all steps reuse the
bucketing. Only skewed periods that are too large for a single task are reshuffled at each step.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from lakestar.functions.keys import surrogate_key
from lakestar.functions.numbers import round_to_cents, finite_or_null, sum_or_zero
from lakestar.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    time_bucket_start,
    seconds_between,
)
from lakestar.operators.graphs import resolve_roots
from lakestar.operators.lookup import broadcast_if_small, look_up
from lakestar.operators.pairing import pair_last_in_first_out, estimate_block_seconds
from lakestar.plans import views
from lakestar.sources.scratch import BucketSpec, materialize
from lakestar.specs import DROPOFF, PICKUP, ROUTE, TRIP_KEY

# Shifts change at 05:00 and 17:00.
SHIFT_SECONDS = 12 * HOUR
FIRST_CHANGEOVER_SECONDS = 5 * HOUR

# Maximum travel time to a stand in each of the three matching passes.
STAND_REACH_SECONDS = (0, 10 * MINUTE, 30 * MINUTE)

# Idle timeout after which a cab is considered off duty.
MAX_WAIT_SECONDS = 90 * MINUTE

PERIOD_KEY = ("vendor_id", "period_start")

RIDES_PER_BUCKET = 100_000
MAX_BUCKETS = 100_000

# Skew threshold: a vendor period with more rides than this is distributed across multiple tasks.
CROWDED_RIDES = 2_000_000


def assign_shifts(trips: DataFrame) -> DataFrame:
    """Return each trip with its ``shift``, an ``opens_shift`` flag, and the empty time and distance to its pickup.

    Empty drives use the typical duration of paid trips on the same route, so every shift is feasible. Trips over three
    hours are flagged as a meter ``left_running``. They do not reliably locate the cab, so each forms its own shift.
    """
    rides = materialize(_prepare_rides(trips))
    valid = _with_duration_seconds(rides.filter("NOT left_running"))
    stands = materialize(_find_stands(valid))
    block_seconds = estimate_block_seconds(views.explode_trip_ends(valid), "time")
    parts = (
        _chain_rides(part, stands, block_seconds, buckets)
        for part, buckets in _split_and_assign_ride_ids(rides)
    )
    return _with_duration_seconds(reduce(DataFrame.unionByName, parts))


def summarize_shifts(assigned: DataFrame) -> DataFrame:
    """Aggregate to one row per shift, splitting its duration into occupied, empty and idle minutes.

    ``shift_id`` is the hash of the first trip's key, and ``fleet_size`` is the vendor's shift count for the period.
    ``paid_miles`` sums all finite distances, and ``implausible_miles`` sums those above the plausible maximum.
    """
    span = seconds_between(F.min(PICKUP), F.max(DROPOFF))
    measures = {
        "shift_end": F.max(DROPOFF),
        "trip_count": count("*"),
        "occupied_minutes": F.sum("seconds") / MINUTE,
        "empty_minutes": F.sum("empty_seconds") / MINUTE,
        "idle_minutes": greatest(
            span - F.sum("seconds") - F.sum("empty_seconds"), lit(0)
        )
        / MINUTE,
        "paid_miles": sum_or_zero("miles"),
        "implausible_miles": sum_or_zero(
            when(col("miles") > views.PLAUSIBLE_MILES, col("miles"))
        ),
        "empty_miles": F.sum("empty_miles"),
        "revenue": round_to_cents(sum_or_zero("total_amount")),
        "left_running": bool_or("left_running"),
    }
    first_trip = (
        F.max(when(col("opens_shift"), col(name))).alias(name)
        for name in (PICKUP, DROPOFF, *ROUTE)
    )
    shifts = materialize(
        assigned.groupBy(*PERIOD_KEY, "shift").agg(
            *(value.alias(name) for name, value in measures.items()), *first_trip
        )
    )
    fleet_sizes = broadcast_if_small(
        shifts.groupBy(*PERIOD_KEY).agg(count("*").alias("fleet_size"))
    )
    return shifts.join(fleet_sizes, list(PERIOD_KEY)).select(
        surrogate_key(*TRIP_KEY).alias("shift_id"),
        *PERIOD_KEY,
        col(PICKUP).alias("shift_start"),
        *measures,
        "fleet_size",
    )


def cab_shift_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain trips into plausible cab shifts to estimate fleet size, idle time and empty driving."""
    return summarize_shifts(assign_shifts(views.trips(spark, data_dir)))


def _prepare_rides(trips: DataFrame) -> DataFrame:
    bucket_start = time_bucket_start(
        add_seconds(PICKUP, -FIRST_CHANGEOVER_SECONDS), SHIFT_SECONDS
    )
    return trips.select(
        *TRIP_KEY,
        add_seconds(bucket_start, FIRST_CHANGEOVER_SECONDS).alias("period_start"),
        (col("trip_duration") > views.PLAUSIBLE_MINUTES[1]).alias("left_running"),
        finite_or_null("trip_distance").alias("miles"),
        finite_or_null("total_amount").alias("total_amount"),
    )


def _with_duration_seconds(rides: DataFrame) -> DataFrame:
    return rides.withColumn("seconds", seconds_between(PICKUP, DROPOFF))


def _split_and_assign_ride_ids(
    rides: DataFrame,
) -> list[tuple[DataFrame, BucketSpec | None]]:
    """Split rides into regular periods (with a bucket spec) and any skewed periods (unbucketed), and assign ids.

    ``ride`` is a compact, nondeterministic id that is negative in skewed periods.
    """
    counts = materialize(rides.groupBy(*PERIOD_KEY).count())
    hot_keys = counts.filter(col("count") > CROWDED_RIDES)
    n_buckets = (
        counts.filter(col("count") <= CROWDED_RIDES)
        .agg(sum_or_zero("count"))
        .first()[0]
        // RIDES_PER_BUCKET
    )
    buckets = BucketSpec(
        PERIOD_KEY,
        min(
            max(n_buckets, rides.sparkSession.sparkContext.defaultParallelism),
            MAX_BUCKETS,
        ),
    )
    regular, skewed = (
        rides.join(broadcast(hot_keys), list(PERIOD_KEY), how)
        for how in ("left_anti", "left_semi")
    )
    # Sort so that ids increase with pickup time, which compresses better in every materialized step.
    regular = regular.repartition(buckets.number, *PERIOD_KEY).sortWithinPartitions(
        PICKUP
    )
    parts = [
        (
            materialize(
                regular.withColumn("ride", monotonically_increasing_id()), buckets
            ),
            buckets,
        )
    ]
    if not hot_keys.isEmpty():
        parts.append(
            (
                materialize(
                    skewed.withColumn("ride", -1 - monotonically_increasing_id())
                ),
                None,
            )
        )
    return parts


def _chain_rides(
    rides: DataFrame, stands: DataFrame, block_seconds: int, buckets: BucketSpec | None
) -> DataFrame:
    """Link rides into chains and set ``shift`` to the id of the first ride in each chain."""
    bucket_cols = buckets.key if buckets else ()
    links = _link_rides(
        rides.filter("NOT left_running"), stands, block_seconds, buckets
    )
    roots = resolve_roots(
        links.selectExpr(*bucket_cols, "ride AS node", "previous_ride AS root"), buckets
    )
    chained = look_up(
        rides.join(links, ["ride", *bucket_cols], "left"),
        roots,
        "ride",
        "node",
        {"root": "shift"},
        bucket_cols,
    )
    assigned = chained.withColumns(
        {"shift": coalesce("shift", "ride"), "opens_shift": isnull("previous_ride")}
    )
    return materialize(
        assigned.fillna(0, ["empty_seconds", "empty_miles"]).drop(
            "ride", "previous_ride"
        ),
        buckets,
    )


def _link_rides(
    rides: DataFrame, stands: DataFrame, block_seconds: int, buckets: BucketSpec | None
) -> DataFrame:
    """Return each matched ``ride`` with its ``previous_ride`` and the empty time and distance between them.

    Ties are broken by ``lot``, a hash of the trip key that, unlike ``ride``, is deterministic across runs.
    """
    unmatched = views.explode_trip_ends(
        rides.withColumn("lot", xxhash64(*TRIP_KEY)), *PERIOD_KEY, "ride", "lot"
    ).selectExpr(
        *PERIOD_KEY,
        "ride",
        "lot",
        "location_id",
        "trip_end = 'pickup' AS is_demand",
        "time AS time_at_location",
    )
    next_pass_cols = {
        name: when(isnull("link"), col(name))
        for name in ("lot", "location_id", "time_at_location")
    }
    links = []
    bucket_cols = buckets.key if buckets else ()
    for reach_seconds in STAND_REACH_SECONDS:
        match_results = _match_rides_at_stands(
            unmatched, stands.filter(col("reach") == reach_seconds), block_seconds
        )
        pass_results = materialize(match_results.withColumns(next_pass_cols), buckets)
        links.append(
            pass_results.filter("link IS NOT NULL").select(
                *bucket_cols, "ride", "link.*"
            )
        )
        unmatched = pass_results.filter("link IS NULL").drop("link")
    return materialize(reduce(DataFrame.unionByName, links), buckets)


def _match_rides_at_stands(
    unmatched: DataFrame, stands: DataFrame, block_seconds: int
) -> DataFrame:
    """Match pickups to dropoffs, returning the pickups (with a ``link`` if matched) and the unmatched dropoffs.

    Event times are adjusted for travel: a cab reaches its stand after the dropoff and must leave before the pickup.
    """
    time_at_stand = add_seconds(
        "time_at_location", expr("if(is_demand, -seconds, seconds)")
    )
    events = unmatched.join(broadcast_if_small(stands), "location_id").withColumn(
        "time", time_at_stand
    )
    payload = ["ride", "seconds", "miles"]
    paired = pair_last_in_first_out(
        events,
        ["stand", *PERIOD_KEY],
        ["lot", "ride"],
        payload,
        MAX_WAIT_SECONDS,
        block_seconds,
    )
    link = struct(
        col("partner.ride").alias("previous_ride"),
        (col("partner.seconds") + col("seconds")).alias("empty_seconds"),
        (col("partner.miles") + col("miles")).alias("empty_miles"),
    )
    retained_events = paired.filter("is_demand OR partner IS NULL")
    return retained_events.select(
        *unmatched.columns, when(isnotnull("partner"), link).alias("link")
    )


def _find_stands(rides: DataFrame) -> DataFrame:
    """Return the busiest reachable location per location and ``reach`` limit, with its travel time and distance."""
    meets_min_duration = col("seconds") >= views.PLAUSIBLE_MINUTES[0] * MINUTE
    plausible_miles = when(
        meets_min_duration & (col("miles") <= views.PLAUSIBLE_MILES), col("miles")
    )
    routes = rides.groupBy(
        least(*ROUTE).alias("one_end"), greatest(*ROUTE).alias("other_end")
    ).agg(
        count("*").alias("trips"),
        ceil(avg(when(meets_min_duration, ceil("seconds")))).alias("seconds"),
        coalesce(avg(plausible_miles), lit(0)).alias("miles"),
    )
    bidirectional_expr = (
        "stack(2, one_end, other_end, other_end, one_end) AS (location_id, stand)"
    )
    edges = materialize(routes).selectExpr(
        bidirectional_expr, "seconds", "miles", "trips"
    )
    volumes = edges.groupBy("stand").agg(F.sum("trips").alias("volume"))
    self_loops = volumes.selectExpr(
        "stand AS location_id", "stand", "0 AS seconds", "0 AS miles"
    )
    return (
        edges.filter("location_id != stand")
        .drop("trips")
        .unionByName(self_loops)
        .join(volumes, "stand")
        .withColumn("reach", explode(lit(list(STAND_REACH_SECONDS))))
        .filter("seconds <= reach")
        .groupBy("location_id", "reach")
        .agg(F.max(struct("volume", "stand", "seconds", "miles")).alias("busiest"))
        .select(
            "location_id", "reach", "busiest.stand", "busiest.seconds", "busiest.miles"
        )
    )
