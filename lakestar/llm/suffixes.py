"""Remove long byte strings that occur more than once in a corpus, by merging Burrows-Wheeler transforms (BWTs).

A global suffix ordering cannot be refined in bounded memory, so suffixes are first partitioned such that identical
strings are co-located.

1. Each window of the target length has an anchor, or minimizer: its substring with the smallest hash. Identical
   windows have identical anchors, so windows whose anchor is unique in the corpus are skipped.
2. Each repeated anchor is assigned to a bucket (``home``), keyed by one of the text sections that contain it. Adjacent
   windows in the same bucket form a piece. Identical pieces are counted and deduplicated.
3. Each bucket's pieces are hash-partitioned into shards. One stage builds a BWT per shard, and the next merges the
   BWTs and uses the longest common prefixes (LCPs) to find intervals of repeated suffixes.
4. Buckets too large for one task are repartitioned recursively, with longer anchors and one bucket per anchor. In the
   base case, the anchor is the whole window and its bucket holds a single piece.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from lakestar.llm.blocks import (
    flatten_bytes,
    hash_windows,
    merge_spans,
    sizes_to_offsets,
    run_offsets,
    splitmix64,
    reduce_sliding_windows,
    iter_text_blocks,
)
from lakestar.llm.burrows_wheeler import BurrowsWheelerTransform, merge, transform
from lakestar.llm.corpus import (
    hash_partition_id,
    required_partitions,
    deduplicate_documents,
    unpack_carried_columns,
)
from lakestar.operators.lookup import broadcast_if_small, splittable_join
from lakestar.sources.scratch import (
    TemporarySteps,
    materialize,
    materialize_with_metrics,
)

# Maximum text size one bucket may contribute to a merge. Merging uses about 90 bytes of memory per input byte.
TARGET_SHARD_BYTES = 1024 * 1024

# Small buckets are packed into one merge, up to roughly this fraction of the maximum size.
MERGE_FILL_FACTOR = 1 / 4

SHARDS_PER_MERGE = 4
MERGES_PER_TASK = 8
SECTION_BYTES = 4096

# Anchors are computed in chunks that fit in the CPU cache.
STRETCH_BYTES = 64 * 1024

BYTE_HASHES = splitmix64(np.arange(256))

RUN_SCHEMA = "id long, anchor long, start int, stop int"
SPAN_SCHEMA = "id long, start long, stop long"
SHARD_SCHEMA = "merge long, preceding binary, whole_rows array<long>, ids array<long>, copies array<long>"

SPANS_EXPR = "zip_with(starts, stops, (start, stop) -> struct(start, stop))"


class _Parting(NamedTuple):
    """Settings for partitioning windows of ``length`` bytes by anchors of ``length - slack`` bytes."""

    length: int
    slack: int
    home_bytes: int
    home_per_anchor: bool = False

    def finer(self) -> "_Parting":
        return self._replace(slack=self.slack // 4, home_per_anchor=True)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, home_bytes: int = TARGET_SHARD_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. Matches are computed on the original input. They may overlap or
    occur within one document, but never cross document boundaries. Returns the documents with ``text`` replaced by
    ``kept`` (the remaining bytes), plus ``n_bytes``, ``n_removed`` and ``removed_spans`` (maximal half-open ranges).
    A span boundary may split a multi-byte character. Hashes are only used for partitioning, so the result is exact.

    Null text is treated as empty. Ids are resolved by ``deduplicate_documents``. Other columns are preserved unless
    their names conflict with an output column.
    """
    if not 1 <= length <= home_bytes:
        raise ValueError(f"the length must be from 1 to {home_bytes}")
    corpus = deduplicate_documents(docs).withColumn(
        "text", coalesce("text", lit("")).cast("binary")
    )
    with TemporarySteps(docs.sparkSession) as steps:
        texts = corpus.select(col("doc_id").alias("id"), "text")
        spans = _find_duplicate_spans(texts, _Parting(length, length // 2, home_bytes))
        removal_spans = steps.keep(
            _merge_overlapping_spans(spans.groupBy(col("id").alias("doc_id")))
        )
    docs_with_spans = corpus.join(
        broadcast_if_small(removal_spans), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "carried",
        "text",
        "coalesce(starts, array()) AS starts",
        "coalesce(stops, array()) AS stops",
    )
    result = docs_with_spans.select(
        "doc_id",
        "carried",
        _remove_spans("text", "starts", "stops").alias("kept"),
        expr("bigint(length(text)) AS n_bytes"),
        expr(
            "aggregate(zip_with(stops, starts, (a, b) -> a - b), 0L, (total, n) -> total + n) AS n_removed"
        ),
        expr(SPANS_EXPR).alias("removed_spans"),
    )
    return unpack_carried_columns(result, docs.drop("text"))


def _find_duplicate_spans(texts: DataFrame, parting: _Parting) -> DataFrame:
    """Return the spans covering the repeated windows of each text, keyed by ``id``. Spans may overlap."""
    with TemporarySteps(texts.sparkSession) as steps:
        occurrences = materialize(_extract_candidate_pieces(texts, parting))
        deduplicated_df = occurrences.groupBy("home", "digest").agg(
            count("*").alias("copies"), first("text").alias("text")
        )
        pieces = materialize(
            deduplicated_df.withColumn("id", monotonically_increasing_id())
        )
        bucket_sizes = pieces.groupBy("home").agg(F.sum(F.length("text")).alias("load"))
        within_limit = col("load") <= parting.home_bytes
        bucket_sizes, metrics = materialize_with_metrics(
            bucket_sizes,
            bytes=F.sum(when(within_limit, col("load"))),
            full=count_if(~within_limit),
        )

        oversized_buckets = broadcast_if_small(
            bucket_sizes.filter(~within_limit).select("home")
        )
        span_dfs = [
            _build_and_merge_shards(
                pieces.join(oversized_buckets, "home", "left_anti"),
                metrics["bytes"],
                parting,
            )
        ]
        if metrics["full"]:
            overflow_pieces = pieces.join(oversized_buckets, "home", "left_semi")
            overflow_spans = _find_duplicate_spans(
                overflow_pieces.select("id", "text"), parting.finer()
            )
            span_dfs.append(
                _merge_overlapping_spans(overflow_spans.groupBy("id")).select(
                    "id", inline(expr(SPANS_EXPR))
                )
            )
            span_dfs.append(
                overflow_pieces.filter("copies > 1").selectExpr(
                    "id", "0L AS start", "bigint(length(text)) AS stop"
                )
            )
        piece_spans = materialize(reduce(DataFrame.unionByName, span_dfs)).join(
            pieces.select("id", "digest"), "id"
        )
        text_spans = splittable_join(
            occurrences.select("id", "offset", "digest"),
            piece_spans.drop("id"),
            ["digest"],
        )
        return steps.keep(
            text_spans.selectExpr(
                "id", "offset + start AS start", "offset + stop AS stop"
            )
        )


def _extract_candidate_pieces(texts: DataFrame, parting: _Parting) -> DataFrame:
    """Return each candidate piece's ``text``, ``digest``, bucket (``home``) and source location.

    Every window with a repeated anchor belongs to exactly one piece.
    """
    runs = materialize(
        texts.mapInArrow(partial(_find_anchor_runs, parting=parting), RUN_SCHEMA)
    )
    section = expr(f"start div {SECTION_BYTES}")
    anchor_buckets = runs.groupBy("anchor").agg(
        F.min(xxhash64("id", section)).alias("home"), count("*").alias("uses")
    )
    repeated_runs = splittable_join(runs, anchor_buckets.filter("uses > 1"), ["anchor"])
    if parting.home_per_anchor:
        # Periodic text yields one run per period. Short sections merge a few runs each into mostly identical pieces.
        repeated_runs = repeated_runs.withColumn("home", col("anchor"))
        section = expr(f"start div {parting.slack + 1}")
    merged_runs = _merge_overlapping_spans(
        repeated_runs.groupBy("id", "home", section)
    ).select("id", "home", inline(expr(SPANS_EXPR)))
    spans_by_id = materialize(
        merged_runs.groupBy("id").agg(
            collect_list(struct("home", "start", "stop")).alias("cuts")
        )
    )
    text_spans = texts.join(broadcast_if_small(spans_by_id), "id").select(
        "id", "text", inline("cuts")
    )
    piece_text = expr(
        f"substring(text, start + 1, stop - start + {parting.length - 1})"
    )
    pieces = text_spans.select(
        "id", col("start").alias("offset"), "home", piece_text.alias("text")
    )
    return pieces.withColumn("digest", unhex(sha2("text", 256)))


def _find_anchor_runs(
    batches: Iterable[pa.RecordBatch], parting: _Parting
) -> Iterator[pa.RecordBatch]:
    """Yield runs ``[start, stop)`` of consecutive windows that share the same occurrence of an ``anchor``.

    Hash ties go to the leftmost position, so two identical windows are never in the same run.
    """
    for block in iter_text_blocks(batches, 8 * STRETCH_BYTES):
        data, offsets = flatten_bytes(block["text"])
        ids, runs = block["id"].to_numpy(), []
        for chunk_start in range(0, len(data) - parting.length + 1, STRETCH_BYTES):
            chunk = data[chunk_start : chunk_start + STRETCH_BYTES + parting.length - 1]
            hashes = hash_windows(
                BYTE_HASHES.take(chunk), parting.length - parting.slack
            )
            sort_keys = hashes << np.uint64(32) | np.arange(
                len(hashes), dtype=np.uint64
            )
            min_positions = reduce_sliding_windows(
                sort_keys, parting.slack + 1, np.minimum
            ).astype(np.uint32)
            run_bounds = run_offsets(min_positions)
            anchor_positions = min_positions[run_bounds[:-1]].astype(np.int64)
            # Windows can cross text boundaries. Keep only those fully inside the text that contains the anchor.
            row = (
                np.searchsorted(offsets, chunk_start + anchor_positions, side="right")
                - 1
            )
            starts = (
                np.maximum(chunk_start + run_bounds[:-1], offsets[row]) - offsets[row]
            )
            stops = (
                np.minimum(
                    chunk_start + run_bounds[1:], offsets[row + 1] - parting.length + 1
                )
                - offsets[row]
            )
            runs.append(
                np.stack(
                    [ids[row], hashes[anchor_positions].view(np.int64), starts, stops]
                )[:, starts < stops]
            )
        if runs:
            ids, anchors, starts, stops = np.concatenate(runs, axis=1)
            yield pa.record_batch(
                {
                    "id": ids,
                    "anchor": anchors,
                    "start": np.int32(starts),
                    "stop": np.int32(stops),
                }
            )


def _build_and_merge_shards(
    pieces: DataFrame, total_bytes: int | None, parting: _Parting
) -> DataFrame:
    n_merges = required_partitions(
        total_bytes, max(1, int(parting.home_bytes * MERGE_FILL_FACTOR))
    )
    partition_keys = {
        "merge": hash_partition_id(n_merges, "home"),
        "shard": hash_partition_id(SHARDS_PER_MERGE, "digest"),
    }
    keyed_pieces = pieces.withColumns(partition_keys).drop("home", "digest")
    # This stage is unusually expensive per byte, so set the partition count to stop Spark coalescing small partitions.
    n_tasks = max(
        pieces.sparkSession.sparkContext.defaultParallelism,
        required_partitions(n_merges, MERGES_PER_TASK),
    )
    shards = keyed_pieces.repartition(n_tasks, "merge", "shard").groupBy(
        "merge", "shard"
    )
    bwts = shards.applyInArrow(_build_shard_bwt, SHARD_SCHEMA).repartition(
        n_tasks, "merge"
    )

    def find_duplicates(shards: pa.Table) -> pa.Table:
        return _find_duplicates_in_shards(shards, parting.length)

    return bwts.groupBy("merge").applyInArrow(find_duplicates, SPAN_SCHEMA)


def _build_shard_bwt(pieces: pa.Table) -> pa.Table:
    bwt = transform(*flatten_bytes(pieces["text"].combine_chunks()))
    row = {
        "merge": pieces["merge"][0].as_py(),
        "preceding": bwt.preceding.tobytes(),
        "whole_rows": bwt.whole_rows,
    }
    return pa.Table.from_pylist(
        [{**row, "ids": pieces["id"].to_numpy(), "copies": pieces["copies"].to_numpy()}]
    )


def _find_duplicates_in_shards(shards: pa.Table, length: int) -> pa.Table:
    """Merge the shards' BWTs and return the spans covered by substrings of ``length`` bytes that occur at least twice."""
    bwts = [
        BurrowsWheelerTransform(
            np.frombuffer(preceding.as_buffer(), np.uint8), whole_rows.values.to_numpy()
        )
        for preceding, whole_rows in zip(shards["preceding"], shards["whole_rows"])
    ]
    ids, copies = (
        shards[name].combine_chunks().flatten().to_numpy() for name in ("ids", "copies")
    )
    suffixes = merge(bwts, length)
    matches_prev = suffixes.common_prefix == length
    is_repeated = (
        matches_prev
        | np.roll(matches_prev, -1)
        | ((suffixes.length >= length) & (copies[suffixes.string] > 1))
    )

    # Use global offsets, with a gap after each piece, to merge the spans of all pieces in one pass.
    offsets = sizes_to_offsets(np.bincount(suffixes.string))
    starts = (
        offsets[suffixes.string[is_repeated] + 1] - 1 - suffixes.length[is_repeated]
    )
    starts, stops = merge_spans(starts, starts + length)
    piece_idx = np.searchsorted(offsets, starts, side="right") - 1
    return pa.table(
        {
            "id": ids[piece_idx],
            "start": starts - offsets[piece_idx],
            "stop": stops - offsets[piece_idx],
        }
    )


def _merge_overlapping_spans(spans: GroupedData) -> DataFrame:
    """Merge each group's overlapping or adjacent spans into sorted ``starts`` and ``stops`` arrays."""
    endpoints = spans.agg(
        *(
            sort_array(collect_list(name)).alias(f"{name}s")
            for name in ("start", "stop")
        )
    )
    return endpoints.withColumns(
        {
            "starts": expr(
                "filter(starts, (start, i) -> coalesce(start > get(stops, i - 1), true))"
            ),
            "stops": expr(
                "filter(stops, (stop, i) -> coalesce(stop < get(starts, i + 1), true))"
            ),
        }
    )


def _remove_spans(data: str, starts: str, stops: str) -> Column:
    """Concatenate the bytes outside the spans. The string cast is safe because Spark joins strings without decoding."""
    gaps = zip_with(
        array_prepend(stops, lit(0).cast("long")),
        array_append(starts, F.length(data).cast("long")),
        lambda start, stop: substring(
            data, (start + 1).cast("int"), (stop - start).cast("int")
        ).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
