"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each task multiplies one block by one shard, tile
by tile, and keeps the top ``k`` per query using partial selection. The per-shard results are then merged by tree
aggregation. Nothing is broadcast, and per-task memory is independent of the size of either input.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
)

from lakestar.llm.blocks import enumerate_lists, sizes_to_offsets
from lakestar.llm.corpus import hash_partition_id, required_partitions

# Each side is replicated once per partition of the other, so partitions are as large as task memory allows.
BLOCK_ROWS = 65_536

# Approximate limit on the values per block or shard. High-dimensional vectors or a large k reduce the row count.
BLOCK_COMPONENTS = 4_000_000

TILE_ROWS = 128
TILE_COLUMNS = 4_096
MERGE_FAN_IN = 16

MAX_SCORE = np.iinfo(np.int64).max
EXCLUDED_SCORE = np.iinfo(np.int64).min

# Cost is the negated score, so sorting ascending by (cost, vec_id) puts the best hit first.
TOP_K_SCHEMA = (
    "query_id long, branch long, hits array<struct<cost: long, vec_id: long>>"
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to an integer ``vector`` using ``floor(scale * x)``.

    Integers make scores independent of summation order. Rows with a null id or embedding, or with a null or
    non-finite component, are dropped. Components saturate at 64 bits. Other columns are ignored.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Candidates with the query's own id are excluded, and
    ties go to the smaller id. Duplicate ids are resolved by keeping the maximum vector. Shorter or empty vectors are
    zero-padded, and scores saturate at 64 bits. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_blocks = _choose_partition_count(
        queries, min(block_rows, required_partitions(BLOCK_COMPONENTS, 2 * k))
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        _choose_partition_count(candidates, block_rows),
        required_partitions(parallelism, n_blocks),
    )

    def search_shard(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = _top_k_in_shard(block, shard.sort_by("vec_id"), k)
        return pa.table(
            {
                "query_id": block["vec_id"],
                "branch": pa.repeat(key[1], len(block)),
                "hits": hits,
            }
        )

    left = _assign_block_and_shard(
        queries,
        block=hash_partition_id(n_blocks, "vec_id"),
        shard=_explode_partition_ids(n_shards),
    )
    right = _assign_block_and_shard(
        candidates,
        block=_explode_partition_ids(n_blocks),
        shard=hash_partition_id(n_shards, "vec_id"),
    )
    cogrouped = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
    hits_df = cogrouped.applyInArrow(search_shard, TOP_K_SCHEMA)
    n_branches = n_shards
    while n_branches > 1:
        merge_groups = hits_df.groupBy(
            "query_id", expr(f"branch div {MERGE_FAN_IN}").alias("branch")
        )
        hits_df = merge_groups.agg(
            F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
        )
        n_branches = required_partitions(n_branches, MERGE_FAN_IN)
    ranked_df = hits_df.select("query_id", posexplode("hits").alias("place", "hit"))
    return ranked_df.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.cost AS score"
    )


def _choose_partition_count(vectors: DataFrame, block_rows: int) -> int:
    n_rows, max_dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    return max(
        required_partitions(n_rows, block_rows),
        required_partitions(n_rows * (max_dim or 0), BLOCK_COMPONENTS),
    )


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(expr(f"sequence(0L, {n_partitions - 1}L)"))


def _assign_block_and_shard(
    vectors: DataFrame, block: Column, shard: Column
) -> DataFrame:
    deduplicated_df = vectors.groupBy(col("vec_id").alias("vec_id")).agg(
        F.max("vector").alias("vector")
    )
    return deduplicated_df.select(
        "vec_id", "vector", block.alias("block"), shard.alias("shard")
    )


def _top_k_in_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.ListArray:
    """Return the top ``k`` candidates for each query, best first. The shard must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries, candidates = _cast_for_exact_matmul(_to_matrix(block), _to_matrix(shard))
    hits = [np.empty((3, 0), np.int64)]
    for row_start in range(0, len(block), TILE_ROWS):
        band = slice(row_start, row_start + TILE_ROWS)
        scores, ids = _top_k_in_band(
            queries[band], query_ids[band], candidates, vec_ids, k
        )
        row, column = np.nonzero(scores != EXCLUDED_SCORE)
        hits.append(np.stack([row_start + row, -scores[row, column], ids[row, column]]))
    hits = np.concatenate(hits, axis=1)
    row, costs, ids = hits[:, np.lexsort(hits[::-1])]
    offsets = sizes_to_offsets(np.bincount(row, minlength=len(block))).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([costs, ids], ["cost", "vec_id"])
    )


def _top_k_in_band(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` scores and candidate ids per query for one row of tiles, ordered by id.

    In each tile, candidates are pruned unless they beat the current k-th best score of at least one query.
    """
    best_scores = best_ids = np.empty((len(queries), 0), np.int64)
    for column_start in range(0, len(candidates), TILE_COLUMNS):
        tile = slice(column_start, column_start + TILE_COLUMNS)
        scores = np.clip(queries @ candidates[tile].T, -MAX_SCORE, MAX_SCORE).astype(
            np.int64
        )
        scores[query_ids[:, None] == vec_ids[tile]] = EXCLUDED_SCORE
        threshold = (
            best_scores.min(axis=1, keepdims=True)
            if best_scores.shape[1] == k
            else EXCLUDED_SCORE
        )
        if (above_threshold := (scores > threshold).any(axis=0)).any():
            scores = np.hstack([best_scores, scores.compress(above_threshold, axis=1)])
            ids = np.hstack(
                [best_ids, np.tile(vec_ids[tile][above_threshold], (len(queries), 1))]
            )
            mask = _top_k_mask(scores, min(k, scores.shape[1]))
            best_scores, best_ids = (
                values[mask].reshape(len(queries), -1) for values in (scores, ids)
            )
    return best_scores, best_ids


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, without sorting. Ties go to the lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    return is_above | (
        is_tied
        & (np.cumsum(is_tied, axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[enumerate_lists(sizes)] = vectors.flatten().to_numpy()
    return matrix


def _cast_for_exact_matmul(
    queries: np.ndarray, candidates: np.ndarray
) -> list[np.ndarray]:
    """Cast both matrices to float64 for speed, or to arbitrary-precision integers if a sum could lose precision."""
    dim = min(queries.shape[1], candidates.shape[1])
    matrices = [queries[:, :dim], candidates[:, :dim]]
    score_bound = np.prod(
        [np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in matrices]
    )
    return [
        matrix.astype(np.float64 if score_bound < 2**52 else object)
        for matrix in matrices
    ]
