"""Running totals over groups of any size.

A plain window sorts an entire group in one task. Here, each group is split into ordered blocks: the block totals
determine each block's offset, and running totals are then computed independently within each block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from lakestar.functions.times import hour_start


def sum_preceding(
    value: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sum ``value`` over the preceding rows of a window, returning 0 for the first row. Use only on small partitions."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    weight: Column | str,
    block_filter: Column | None = None,
) -> DataFrame:
    """Add ``weight_before``, the total weight of the group's preceding rows, and ``group_weight``, the group total.

    ``block`` must be numeric and non-decreasing in ``order_by`` order. It is also returned, so later windows within
    blocks need no shuffle. Group columns must not be null. If only some ranks are needed, skip sorting the other blocks
    by passing ``block_filter``, a predicate on ``block_offset``, ``block_weight`` and ``group_weight``.
    """
    block_key = ["block", *group_cols]
    # A non-nullable block stops Spark from adding a null filter to only one side of the join, so both reuse one input.
    with_block = df.withColumn("block", coalesce(block, lit(0)))
    block_totals = with_block.groupBy(*block_key).agg(
        F.sum(weight).alias("block_weight")
    )
    offsets = block_totals.withColumns(
        {
            "block_offset": sum_preceding("block_weight", group_cols, ["block"]),
            "group_weight": F.sum("block_weight").over(Window.partitionBy(*group_cols)),
        }
    )
    with_offsets = with_block.join(
        offsets if block_filter is None else offsets.filter(block_filter), block_key
    )
    weight_before = col("block_offset") + sum_preceding(weight, block_key, order_by)
    return with_offsets.select(
        *df.columns, "block", weight_before.alias("weight_before"), "group_weight"
    )


def compute_hourly_balance(
    events: DataFrame,
    group_cols: Sequence[str],
    is_entry: Column,
    measures: Sequence[Column],
) -> DataFrame:
    """Compute an hourly balance that increases by one for each ``is_entry`` event and decreases by one for each exit.

    ``events`` must have a ``time`` column. Returns one row per group and ``hour_start`` that has events, with the
    ``opening`` balance, ``entries``, ``exits`` and the named ``measures``. Measures aggregate over one row per
    timestamp, with its ``time``, ``entries``, ``exits`` and the ``change`` in balance since the start of the hour.
    """
    net_change = col("entries") - col("exits")
    timestamp_counts = events.groupBy(*group_cols, "time").agg(
        count_if(is_entry).alias("entries"), count_if(~is_entry).alias("exits")
    )
    hourly = (
        timestamp_counts.withColumn("hour_start", hour_start("time"))
        .withColumn(
            "change",
            sum_preceding(net_change, ["hour_start", *group_cols], ["time"])
            + net_change,
        )
        .groupBy(*group_cols, "hour_start")
        .agg(
            *measures, F.sum("entries").alias("entries"), F.sum("exits").alias("exits")
        )
    )
    return hourly.withColumn(
        "opening", sum_preceding(net_change, group_cols, ["hour_start"])
    )
