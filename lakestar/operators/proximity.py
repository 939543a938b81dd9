"""Single-linkage clustering of rows that are close in two timestamp columns, without a pairwise self-join.

The two timestamps form a plane, divided into square grid cells as wide as the tolerance. All rows in a cell are
linked, and links can only reach the eight adjacent cells. A single sweep determines which adjacent cells are linked,
and the clusters are the connected components of the resulting cell graph.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from lakestar.functions.times import MICROS_PER_SECOND, time_bucket
from lakestar.operators.graphs import connected_components
from lakestar.operators.lookup import look_up, splittable_join
from lakestar.sources.scratch import materialize

# Four of the eight neighbours; the other four are covered by symmetry.
NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))

CELLS_PER_STRIP = 8


def group_nearby_rows(
    df: DataFrame,
    match_cols: Sequence[str],
    time_cols: Sequence[str],
    within_seconds: int,
) -> DataFrame:
    """Return the rows in clusters of two or more, with their cluster's ``group_size`` and ``earliest`` timestamps.

    Two rows are linked if they are equal on ``match_cols`` and each of the two ``time_cols`` differs by at most
    ``within_seconds``. A cluster is a set of transitively linked rows.
    """
    x, y = (time_bucket(time_col, within_seconds) for time_col in time_cols)
    cell = struct(struct(*match_cols).alias("alike"), x.alias("x"), y.alias("y"))
    candidates = materialize(_drop_isolated_rows(df, match_cols, x)).withColumn(
        "_cell", cell
    )
    roots = connected_components(
        _build_cell_edges(candidates, time_cols, within_seconds)
    )
    labelled = look_up(candidates, roots, "_cell", "node", {"root": "_root"})
    members = labelled.withColumn("_root", coalesce("_root", "_cell"))
    clusters = members.groupBy("_root").agg(
        count("*").alias("group_size"), F.min(struct(*time_cols)).alias("earliest")
    )
    return splittable_join(members, clusters.filter("group_size > 1"), ["_root"]).drop(
        "_root", "_cell"
    )


def _drop_isolated_rows(
    df: DataFrame, match_cols: Sequence[str], x: Column
) -> DataFrame:
    """Filter out the many rows with no other matching row in, or adjacent to, their strip of cells along ``x``."""
    lower_strip, own_strip, upper_strip = (
        floor((x + offset) / CELLS_PER_STRIP) for offset in (-1, 0, 1)
    )
    exploded = df.withColumn("_strip", explode(sequence(lower_strip, upper_strip)))
    shared_strips = (
        exploded.groupBy(xxhash64(*match_cols, "_strip").alias("_strip"))
        .count()
        .filter("count > 1")
    )
    with_strip = df.withColumn("_strip", xxhash64(*match_cols, own_strip))
    return splittable_join(with_strip, shared_strips, ["_strip"], "left_semi").drop(
        "_strip"
    )


def _build_cell_edges(
    df: DataFrame, time_cols: Sequence[str], within_seconds: int
) -> DataFrame:
    """Build the edges between adjacent cells that have at least one pair of linked rows.

    Let (u, v) be a row's offsets within its cell. Row a is within tolerance of row b in the cell at offset (dx, dy)
    iff dx*b.u <= dx*a.u and dy*b.v <= dy*a.v. Sorting by dx*u reduces this to checking a running minimum of dy*v.
    """
    u, v = (
        pmod(unix_micros(time_col), lit(within_seconds * MICROS_PER_SECOND))
        for time_col in time_cols
    )
    bounds = df.groupBy("_cell", u.alias("u")).agg(
        F.min(v).alias("low"), F.max(v).alias("high")
    )

    def shift_cell(dx: int, dy: int) -> Column:
        return struct(
            "_cell.alike",
            (col("_cell.x") + dx).alias("x"),
            (col("_cell.y") + dy).alias("y"),
        )

    def build_sweep_event(dx: int, dy: int, is_src: bool) -> Column:
        return struct(
            (shift_cell(0, 0) if is_src else shift_cell(-dx, -dy)).alias("src"),
            (shift_cell(dx, dy) if is_src else shift_cell(0, 0)).alias("dst"),
            lit(is_src).alias("is_src"),
            (dx * col("u")).alias("across"),
            (greatest if is_src else least)(dy * col("low"), dy * col("high")).alias(
                "along"
            ),
        )

    event_array = array(
        *(
            build_sweep_event(*offset, is_src)
            for offset in NEIGHBOUR_OFFSETS
            for is_src in (True, False)
        )
    )
    sweep_events = bounds.select(inline(event_array))
    sweep_window = Window.partitionBy("src", "dst").orderBy("across", "is_src")
    running_min = F.min(when(~col("is_src"), col("along"))).over(sweep_window)
    return (
        sweep_events.withColumn("nearest", running_min)
        .filter("is_src AND nearest <= along")
        .select("src", "dst")
    )
