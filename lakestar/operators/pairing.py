"""One-to-one LIFO matching of supply and demand events, without generating candidate pairs or iterating.

Each supply increments a running balance and each demand decrements it. Under LIFO, a demand that lowers the balance
from n + 1 to n matches the supply that last raised it from n to n + 1. Matching events are therefore adjacent among
those that cross the same level, so a running total and a window function find all pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lag, lead, struct, when

from lakestar.functions.times import HOUR, MINUTE, seconds_between, time_bucket
from lakestar.operators.running import running_total

BLOCK_EVENTS = 1_000_000


def estimate_block_seconds(
    events: DataFrame, time_col: str, block_events: int = BLOCK_EVENTS
) -> int:
    """Estimate the seconds spanned by ``block_events`` events at the peak per-minute rate, clamped to [1, 3600]."""
    peak_per_minute = (
        events.groupBy(time_bucket(time_col, MINUTE))
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 1
    )
    return min(max(MINUTE * block_events // peak_per_minute, 1), HOUR)


def pair_last_in_first_out(
    events: DataFrame,
    group_cols: Sequence[str],
    tie_break_cols: Sequence[str],
    payload_cols: Sequence[str],
    within_seconds: int,
    block_seconds: int = HOUR,
) -> DataFrame:
    """Add a ``partner`` struct with the ``time`` and ``payload_cols`` of the matched event, or null if unmatched.

    Events must have a ``time`` and an ``is_demand`` flag. A demand matches the latest unmatched supply in its group,
    unless that supply is more than ``within_seconds`` earlier. At equal timestamps, supplies sort first and
    ``tie_break_cols`` break remaining ties. Group columns must not be null.

    Events are first matched within blocks of ``block_seconds``. At most the first and last event per balance level
    remain unmatched in each block, and only these are matched across blocks. A window partition therefore holds at
    most one block's events, or two events per block. The block size does not affect the result.
    """
    order_by = ["time", "is_demand", *tie_break_cols]
    is_demand = col("is_demand")
    with_balance = running_total(
        events,
        group_cols,
        order_by,
        time_bucket("time", block_seconds),
        when(is_demand, -1).otherwise(1),
    )
    level_window = Window.partitionBy(
        "block", *group_cols, col("weight_before") - is_demand.cast("int")
    ).orderBy(*order_by)
    event = struct("time", *payload_cols)
    adjacent_event = when(is_demand, lag(event).over(level_window)).otherwise(
        lead(event).over(level_window)
    )
    within_tolerance = F.abs(seconds_between("time", "partner.time")) <= within_seconds
    paired = (
        with_balance.withColumn("partner", adjacent_event)
        .withColumn("block", when(isnotnull("partner"), col("block")))
        .withColumn("partner", coalesce("partner", adjacent_event))
    )
    return paired.select(
        *events.columns, when(within_tolerance, col("partner")).alias("partner")
    )
