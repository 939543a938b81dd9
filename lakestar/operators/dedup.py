"""Deterministic, skew-tolerant deduplication. Results do not depend on input order.

Rows compare column by column: nulls first, NaN last, strings by code point. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lakestar.operators.lookup import broadcast_if_small, splittable_join
from lakestar.operators.sieve import split_by_bloom_filter
from lakestar.sources.scratch import materialize

# Up to this row count, a single task can sort the input, so prefiltering for duplicate keys is not worth the cost.
FEW_ROWS = 500_000

# The Bloom filter is sized for one duplicate key per this many rows. Far beyond that, most rows are candidates anyway.
ROWS_PER_DUPLICATE_KEY = 10

# Target number of key hashes counted per task, regardless of input size.
HASHES_PER_TASK = 500_000

# Maximum candidate rows sorted per task, before or after the shuffle. Exceeding it repartitions all candidates.
MOST_SORTED_ROWS = 500_000


def keep_least(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return the minimum row per key, ordered by ``order_by`` and then by the other columns from left to right.

    This uses an aggregation, so each task reduces a key to one row before the shuffle. ``measures`` are additional
    named aggregates over each key's rows, computed in the same pass.
    """
    return _deduplicate_by_aggregate(df, key, order_by, measures, F.min)


def keep_latest(
    df: DataFrame, key: Sequence[str], version: Sequence[Column | str]
) -> DataFrame:
    """Return the maximum row per key, ordered by ``version`` and then by the other columns from left to right."""
    return _deduplicate_by_aggregate(df, key, version, (), F.max)


def split_duplicate_candidates(
    df: DataFrame,
    key: Sequence[str],
    row_count: int,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> tuple[DataFrame, DataFrame]:
    """Split approximately ``row_count`` rows into rows with a guaranteed unique key and duplicate candidates.

    Only the candidates need deduplicating, so the unique rows are never sorted or shuffled. Detecting duplicates
    shuffles a 64-bit hash per row. ``df`` is scanned twice for its keys and once for each output.

    The candidates are returned after applying ``deduplicate``, which groups by the key. If there are too many to sort
    in the input or shuffle partitions, e.g. after files were delivered twice, they are repartitioned to fit their size.
    """
    if row_count <= FEW_ROWS:
        return df.limit(0), deduplicate(df)
    # Nearly all hashes are distinct, so map-side aggregation would only make each task buffer all of its split's hashes.
    hashes = df.select(xxhash64(*key).alias("_key_hash"))
    duplicate_hashes = materialize(
        _repeated_hashes(
            hashes.repartition(row_count // HASHES_PER_TASK + 1, "_key_hash")
        )
    )
    unique, candidates = split_by_bloom_filter(
        df, key, duplicate_hashes.drop("count"), row_count // ROWS_PER_DUPLICATE_KEY
    )
    partition_counts = candidates.groupBy(spark_partition_id()).count()
    max_count, total = (
        partition_counts.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    if (
        max(
            max_count,
            total / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        <= MOST_SORTED_ROWS
    ):
        return unique, deduplicate(candidates)
    return unique, reduce(
        DataFrame.unionByName,
        map(
            deduplicate,
            _partition_with_skew_handling(candidates, key, duplicate_hashes, total),
        ),
    )


def mark_least(df: DataFrame, key: Sequence[str], flag_col: str) -> DataFrame:
    """Return all rows, with ``flag_col`` true on exactly the one row per key that ``keep_least`` would keep.

    For unique keys, only the hashes are shuffled and the rows are not sorted. Rows with duplicate keys are ranked once
    and materialized, so every use of the result sees the same rows flagged.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*key))
    duplicate_hashes = broadcast_if_small(
        materialize(_repeated_hashes(hashed).drop("count"))
    )
    unique, candidates = (
        hashed.join(duplicate_hashes, "_key_hash", how).drop("_key_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique.withColumn(flag_col, lit(True)).unionByName(
        materialize(_mark_least_two_phase(candidates, key, flag_col))
    )


def find_duplicate_candidates(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Return all rows with a duplicate key, plus any false positives from hash collisions.

    Only 64-bit hashes are counted, making this a cheap prefilter for a more expensive exact duplicate check.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*key))
    duplicate_hashes = _repeated_hashes(hashed).drop("count")
    return splittable_join(hashed, duplicate_hashes, ["_key_hash"], "left_semi").drop(
        "_key_hash"
    )


def order_timestamps_first(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the key columns with timestamps first. Sorting is fastest with a high-cardinality leading column."""
    types = dict(df.dtypes)
    return sorted(key, key=lambda name: types[name] != "timestamp")


def _repeated_hashes(hashed: DataFrame) -> DataFrame:
    return hashed.groupBy("_key_hash").count().filter("count > 1")


def _partition_with_skew_handling(
    rows: DataFrame, key: Sequence[str], duplicate_hashes: DataFrame, row_count: int
) -> list[DataFrame]:
    """Split the rows into DataFrames with disjoint keys and bounded partition sizes.

    The first is partitioned by the key, so grouping it needs no further shuffle. Hot keys go into a second DataFrame
    and are salted across partitions, so only their partial aggregates are combined in a single task.
    """
    # Hash partitioning is uneven, so target half-full partitions made up of many small salt buckets.
    num_partitions = 2 * row_count // MOST_SORTED_ROWS + 1
    rows_per_salt = MOST_SORTED_ROWS / 20
    hot_keys = duplicate_hashes.select(
        "_key_hash", ceil(col("count") / rows_per_salt).alias("_shares")
    ).filter("_shares > 1")
    if hot_keys.isEmpty():
        return [rows.repartition(num_partitions, *key)]
    # The salt depends on row position, so materialize to keep it stable across task retries.
    marked = materialize(
        rows.join(broadcast(hot_keys), xxhash64(*key) == col("_key_hash"), "left").drop(
            "_key_hash"
        )
    )
    salt = monotonically_increasing_id() % col("_shares")
    return [
        marked.filter("_shares IS NULL")
        .drop("_shares")
        .repartition(num_partitions, *key),
        marked.filter("_shares IS NOT NULL")
        .repartition(num_partitions, *key, salt)
        .drop("_shares"),
    ]


def _mark_least_two_phase(
    df: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag the minimum row per key by ranking within each input partition, then ranking the local minima globally.

    All other rows stay distributed, so even a heavily duplicated key is never collected in a single task.
    """
    key_cols = order_timestamps_first(df, key)
    value_cols = [name for name in df.columns if name not in key]
    is_first = (
        row_number().over(
            Window.partitionBy(*key_cols, "_heat").orderBy(*value_cols or key)
        )
        == 1
    )
    local_phase = df.withColumn("_heat", spark_partition_id())
    global_phase = local_phase.withColumn("_heat", when(~is_first, col("_heat")))
    return global_phase.withColumn(flag_col, col("_heat").isNull() & is_first).drop(
        "_heat"
    )


def _deduplicate_by_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[Column],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    priority = [struct(*order_by).alias("_priority")] if order_by else []
    grouped = df.groupBy(*order_timestamps_first(df, key)).agg(
        agg_func(struct(*priority, *value_cols)).alias("_row"), *measures
    )
    columns = [name if name in key else f"_row.{name}" for name in df.columns]
    return grouped.select(*columns, *grouped.columns[len(key) + 1 :])
