"""Joins from a large, possibly skewed table to a lookup table with one row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Check whether ``df`` is small enough to broadcast. Triggers a Spark job.

    Size is measured on the rows serialized as JSON, which, unlike file size, is unaffected by compression.
    """
    size = df.agg(
        F.sum(octet_length(to_json(struct("*"), {"ignoreNullFields": "false"})))
    ).first()[0]
    return (size or 0) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the limit.

    Otherwise, rebalance it for a shuffle join. This discards any existing partitioning so Spark can split hot keys.
    """
    return broadcast(df) if fits_broadcast(df, limit_bytes) else df.hint("rebalance")


def splittable_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns with matching names and types, allowing hot keys in ``df`` to be split across tasks.

    Adaptive query execution only splits a skewed join if no other operator reuses its partitioning, as an upstream or
    downstream aggregation on the same key would. Adding a hash of the key to the join keys prevents that reuse.
    """
    left, right = (side.withColumn("_join_hash", xxhash64(*on)) for side in (df, other))
    joined = left.join(right, ["_join_hash", *on], how)
    return joined.select(
        *df.columns, *(name for name in joined.columns if name not in left.columns)
    )


def look_up(
    df: DataFrame,
    dimension: DataFrame,
    foreign_key: str,
    key: str,
    columns: Mapping[str, str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Left join dimension ``columns`` onto ``df`` under new names, null where ``foreign_key`` matches no ``key``.

    The dimension must be unique on ``key`` to preserve the row count. For a role-playing dimension, call this once
    per role. ``per`` lists additional join keys present on both sides.
    """
    key_aliases = {f"_member_{index}": name for index, name in enumerate([key, *per])}
    aliased_dimension = dimension.select(
        *(col(name).alias(key_alias) for key_alias, name in key_aliases.items()),
        *(col(old).alias(new) for old, new in columns.items()),
    )
    conditions = [
        col(name) == col(key_alias)
        for name, key_alias in zip([foreign_key, *per], key_aliases)
    ]
    return df.join(aliased_dimension, conditions, "left").drop(*key_aliases)
