"""Time-series operators that avoid pairwise range joins.

Each key's timeline is partitioned into blocks that are sorted independently. The few rows a block needs from
neighbouring blocks are replicated into it.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnull,
    lag,
    last,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from lakestar.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    seconds_between,
    time_bucket,
)

HOURS_PER_CHUNK = 1_000


def expand_hours(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per ``hour_start`` in [``start``, ``end``). ``end`` must be after ``start``.

    Ranges are exploded in chunks, so even one spanning centuries does not create a large array.
    """
    first_hour = time_bucket(start.cast("timestamp"), HOUR)
    last_hour = time_bucket(end.cast("timestamp"), HOUR) - 1
    chunks = df.withColumn(
        "hour_start", explode(sequence(first_hour, last_hour, lit(HOURS_PER_CHUNK)))
    )
    chunk_end = least(col("hour_start") + HOURS_PER_CHUNK - 1, last_hour)
    hours = chunks.withColumn("hour_start", explode(sequence("hour_start", chunk_end)))
    return hours.withColumn("hour_start", timestamp_seconds(col("hour_start") * HOUR))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    within_seconds: int,
    forward: bool = False,
    strict: bool = False,
    block_seconds: int = HOUR,
) -> DataFrame:
    """Add a ``match`` struct to each left row: the nearest right row with equal ``on`` columns, or null.

    The match is the latest row up to ``within_seconds`` earlier or, if ``forward``, the earliest up to that much
    later. ``strict`` excludes equal timestamps. Timestamp ties resolve to the maximum right row, or the minimum if
    ``forward``. Left rows with the same timestamp go to one task, so aggregate or deduplicate them first if skewed.
    """
    agg_func, step = (F.min, -1) if forward else (F.max, 1)
    payload = struct(
        time_col, *(name for name in right.columns if name not in (*on, time_col))
    )
    block = time_bucket(time_col, block_seconds)
    candidates = (
        right.groupBy(time_col, *on)
        .agg(agg_func(payload).alias("_candidate"))
        .withColumn("_block", block)
    )
    target_blocks = sequence(
        col("_block") + step,
        col("_block") + step * ceil(within_seconds / block_seconds),
    )
    replicated = (
        candidates.groupBy("_block", *on)
        .agg(
            agg_func("_candidate").alias("_candidate"),
            agg_func(time_col).alias(time_col),
        )
        .withColumn("_block", explode(target_blocks))
    )
    timeline = left.withColumn("_block", block).unionByName(
        candidates.unionByName(replicated), allowMissingColumns=True
    )
    is_left = isnull("_candidate")
    order_by = (
        desc(time_col) if forward else asc(time_col),
        is_left.desc() if strict else is_left.asc(),
    )
    window = (
        Window.partitionBy("_block", *on)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = timeline.withColumn(
        "match", last("_candidate", ignorenulls=True).over(window)
    ).filter(is_left)
    within_tolerance = (
        F.abs(seconds_between(time_col, f"match.{time_col}")) <= within_seconds
    )
    return matched.select(
        *left.columns, when(within_tolerance, col("match")).alias("match")
    )


def count_neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    within_seconds: int,
    block_seconds: int = HOUR,
) -> DataFrame:
    """Return the row ``count`` and the number of ``neighbours`` per row for each group and distinct timestamp.

    Neighbours are the other rows in the group at most ``within_seconds`` away.
    """
    first_block, last_block = (
        time_bucket(add_seconds(time_col, offset), block_seconds)
        for offset in (-within_seconds, within_seconds)
    )
    timestamp_counts = (
        df.groupBy(*group_cols, time_col)
        .count()
        .withColumn("_block", explode(sequence(first_block, last_block)))
    )
    window = Window.partitionBy("_block", *group_cols).orderBy(unix_micros(time_col))
    tolerance_micros = within_seconds * MICROS_PER_SECOND
    # Spark recomputes a sliding frame for every row; subtracting two cumulative sums takes linear time.
    count_through_end, count_before_start = (
        coalesce(
            F.sum("count").over(window.rangeBetween(Window.unboundedPreceding, bound)),
            lit(0),
        )
        for bound in (tolerance_micros, -tolerance_micros - 1)
    )
    counted = timestamp_counts.withColumn(
        "neighbours", count_through_end - count_before_start - 1
    )
    return counted.filter(col("_block") == time_bucket(time_col, block_seconds)).drop(
        "_block"
    )


def compute_block_spans(
    df: DataFrame, group_cols: Sequence[str], time_col: str, block_seconds: int
) -> DataFrame:
    """Return the ``first`` and ``last`` timestamp per group and time ``block``. Duplicates do not affect the result."""
    blocks = df.groupBy(
        *group_cols, time_bucket(time_col, block_seconds).alias("block")
    )
    return blocks.agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))


def find_gaps(
    spans: DataFrame, group_cols: Sequence[str], longer_than_seconds: int
) -> DataFrame:
    """Find each group's gaps exceeding ``longer_than_seconds``, given ``compute_block_spans`` with that block size.

    Such a gap cannot fall inside a block, so the work per group scales with its time range rather than its row count.
    """
    gap_start = lag("last").over(Window.partitionBy(*group_cols).orderBy("block"))
    gaps = spans.select(
        *group_cols, gap_start.alias("gap_start"), col("first").alias("gap_end")
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    return gaps.filter(gap_seconds > longer_than_seconds).withColumn(
        "gap_minutes", gap_seconds / MINUTE
    )


def sessionize_intervals(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Add ``run``, a session number shared by a group's intervals that overlap or are at most ``gap_seconds`` apart.

    Each group's intervals are sorted in one task, so aggregate point events into time blocks of ``gap_seconds`` first.
    The number of intervals is then bounded by the time range.
    """
    window = Window.partitionBy(*group_cols).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = seconds_between(previous_max_end, start_col) > gap_seconds
    return intervals.withColumn("run", count_if(is_new_session).over(window))
