"""Exact order statistics computed without collecting a group in a single task.

Equal values are aggregated into counts before the first shuffle, and the counts are ranked block by block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from lakestar.functions.numbers import floor_div, ceil_div, log_scale_bucket
from lakestar.operators.rules import any_of
from lakestar.operators.running import running_total


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    blocks_per_doubling: int = 2,
) -> DataFrame:
    """Return each group's ``row_count`` and one column for each ``name: (column, q)`` in ``quantiles``.

    Quantile q of n sorted values lies at zero-based position q(n-1) and is linearly interpolated. Group columns
    must not be null, and values must be finite.
    """
    columns, probabilities = (
        list(dict.fromkeys(part)) for part in zip(*quantiles.values())
    )
    series_key = [*group_cols, "measure"]
    values = df.select(
        *group_cols, posexplode(array(*columns)).alias("measure", "value")
    )
    positions = [q * (col("group_weight") - 1) for q in probabilities]

    def covers_position(position: Column, start_col: str, size_col: str) -> Column:
        """Check whether a rank range contains the floor or ceiling of ``position``."""
        return (col(start_col) - 1 < position) & (
            position < col(start_col) + col(size_col)
        )

    def interpolate(position: Column) -> Column:
        bounding_value = when(
            covers_position(position, "weight_before", "count"), col("value")
        )
        return F.min(bounding_value) + (position - floor(position)) * (
            F.max(bounding_value) - F.min(bounding_value)
        )

    block = log_scale_bucket("value", blocks_per_doubling)
    block_filter = any_of(
        covers_position(position, "block_offset", "block_weight")
        for position in positions
    )
    per_column = (
        running_total(
            values.groupBy(*series_key, "value").count(),
            series_key,
            ["value"],
            block,
            "count",
            block_filter,
        )
        .groupBy(*series_key, "group_weight")
        .agg(
            *(
                interpolate(position).alias(f"level_{index}")
                for index, position in enumerate(positions)
            )
        )
    )
    quantile_exprs = (
        F.max(
            when(
                col("measure") == columns.index(column),
                col(f"level_{probabilities.index(q)}"),
            )
        ).alias(name)
        for name, (column, q) in quantiles.items()
    )
    return per_column.groupBy(*group_cols).agg(
        F.max("group_weight").alias("row_count"), *quantile_exprs
    )


def compute_ntiles(
    df: DataFrame, value_col: str, num_tiles: int, blocks_per_doubling: int = 16
) -> DataFrame:
    """Divide the rows, ordered by ``value_col``, into tiles whose sizes differ by at most one. Values must be finite.

    Returns one row per ``tile`` (1-based) and distinct value, with its row ``count``. A frequent value may span
    several tiles.
    """
    block = log_scale_bucket(value_col, blocks_per_doubling)
    ranked = running_total(
        df.groupBy(value_col).count(), [], [value_col], block, "count"
    )
    start = col("weight_before")
    end = col("weight_before") + col("count")
    total_rows = col("group_weight")
    tile_range = sequence(
        floor_div(start * num_tiles, total_rows),
        floor_div((end - 1) * num_tiles, total_rows),
    )
    tile_start, tile_end = (
        ceil_div((col("tile") + offset) * total_rows, lit(num_tiles))
        for offset in (0, 1)
    )
    tile_counts = ranked.withColumn("tile", explode(tile_range)).select(
        (col("tile") + 1).cast("int").alias("tile"),
        value_col,
        (least(end, tile_end) - greatest(start, tile_start)).alias("count"),
    )
    return tile_counts.filter("count > 0")
