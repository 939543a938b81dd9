"""Find the few rows of a large table that match a large key set, without shuffling the table.

The keys are added to a size-bounded Bloom filter, which is broadcast. It has no false negatives, and a subsequent
exact step removes the false positives. A saturated filter affects performance, never correctness.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from lakestar.operators.lookup import fits_broadcast, splittable_join

# Split-block Bloom filter, stored as one row per block. A key sets one bit in each 64-bit word of its block.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32

# Caps the filter's bitset at 32 MB.
MOST_BLOCKS = 2**19


def split_by_bloom_filter(
    df: DataFrame, key: Sequence[str], hashes: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches.

    ``hashes`` has a single column, the ``xxhash64`` of the keys to match. ``key_count`` is only used to size the filter.
    """
    block_index = expr(
        f"pmod(xxhash64(_sieve_hash), {min(key_count // KEYS_PER_BLOCK + 1, MOST_BLOCKS)})"
    )
    masks = {
        f"_word_{index}": f"shiftleft(1L, int(shiftright(_sieve_hash, {6 * index}) & 63))"
        for index in range(WORDS_PER_BLOCK)
    }
    words = (expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom_filter = (
        hashes.toDF("_sieve_hash").groupBy(block_index.alias("_block")).agg(*words)
    )
    probed = df.withColumn("_sieve_hash", xxhash64(*key)).join(
        broadcast(bloom_filter), block_index == col("_block"), "left"
    )
    might_contain = expr(
        " AND ".join(
            f"(coalesce({word}, 0L) & {mask}) != 0" for word, mask in masks.items()
        )
    )
    temp_cols = ["_sieve_hash", *bloom_filter.columns]
    return probed.filter(~might_contain).drop(*temp_cols), probed.filter(
        might_contain
    ).drop(*temp_cols)


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on all columns of ``keys``, which must have the same names and types in ``df``."""
    if fits_broadcast(keys):
        return df.join(broadcast(keys), keys.columns, "left_semi").select(*df.columns)
    _, candidates = _bloom_split_by_keys(df, keys)
    return splittable_join(candidates, keys, keys.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on all columns of ``keys``, which must have the same names and types in ``df``."""
    if fits_broadcast(keys):
        return df.join(broadcast(keys), keys.columns, "left_anti").select(*df.columns)
    unmatched, candidates = _bloom_split_by_keys(df, keys)
    return unmatched.unionByName(
        splittable_join(candidates, keys, keys.columns, "left_anti")
    )


def _bloom_split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_by_bloom_filter(
        df, keys.columns, keys.select(xxhash64(*keys.columns)), keys.count()
    )
