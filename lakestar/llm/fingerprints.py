"""A self-join on 64-bit keys, for jobs with a key per word or character, most of which occur only once.

One Spark row per key would be several times larger than the source text. Tasks therefore shuffle packed keys, one row
per text block and hash bucket, and only duplicate keys are expanded into individual rows.

With a very large bucket count, a block has hardly any keys per bucket, and a hot key present in every block would skew
its bucket. Keys are then routed through multiple shuffle stages. Each stage finds the duplicates within each bucket
and forwards only the earliest occurrences.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from lakestar.llm.blocks import (
    BLOCK_BYTES,
    to_binary_array,
    flatten_bytes,
    run_offsets,
    splitmix64,
    iter_text_blocks,
)
from lakestar.llm.corpus import required_partitions

KEYS_PER_BUCKET = 1_500_000

# Approximate maximum number of packed rows emitted per block or bucket.
FAN_OUT = 4_096

PACKED_DTYPES = {"keys": np.uint64, "doc_ids": np.int64, "positions": np.int32}
PACKED_SCHEMA = "bucket int, keys binary, doc_ids binary, positions binary"
DUPLICATE_SCHEMA = (
    "key long, doc_id long, position int, earlier_id long, earlier_position int"
)


class Occurrences(NamedTuple):
    """Parallel arrays of keys, their document ids and their positions within those documents."""

    keys: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray


class _ShuffleStage(NamedTuple):
    """A shuffle stage that salts each key by source across ``lanes`` adjacent buckets. The last stage has one lane."""

    buckets: int
    lanes: int

    def own_bucket(self, keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys) % np.uint64(self.buckets)).astype(np.int32)

    def destination(self, keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
        return self.own_bucket(keys) // self.lanes * self.lanes + salt % self.lanes


def find_duplicate_keys(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Occurrences],
    expected_keys: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one or a few rows for every occurrence (``key``, ``doc_id``, ``position``) of a duplicate key.

    ``earlier_id`` and ``earlier_position`` reference the same or an earlier occurrence of the key. If an earlier one
    exists, at least one row references one, in an earlier document where possible. No other pairs are generated.

    ``extract_keys`` receives blocks of ``rows``, split by ``text`` size. Within a block, a key is routed to its hash
    bucket only for the first document containing it. Duplicates within the block all go to one bucket derived from the
    block. This spreads hot keys across all buckets and makes adjacent keys reference the same earlier document.
    """
    num_buckets = required_partitions(expected_keys, KEYS_PER_BUCKET)
    num_partitions = min(
        num_buckets,
        max(FAN_OUT, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    stages = [_ShuffleStage(num_buckets, required_partitions(num_buckets, FAN_OUT))]
    while stages[-1].lanes > 1:
        stages.append(
            _ShuffleStage(num_buckets, required_partitions(stages[-1].lanes, FAN_OUT))
        )

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield _partition_block(extract_keys(block), stages[0])

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(num_partitions, "bucket").groupBy("bucket")

    # Sort so that a retried task produces the same blocks as the original attempt.
    stage_groups = [
        group_by_bucket(
            rows.sortWithinPartitions(*rows.columns).mapInArrow(
                partition_batches, PACKED_SCHEMA
            )
        )
    ]
    for stage, next_stage in pairwise(stages):
        stage_groups.append(
            group_by_bucket(_forward_to_next_stage(stage_groups[-1], stage, next_stage))
        )
    return reduce(
        DataFrame.unionByName,
        (
            grouped.applyInArrow(_find_bucket_duplicates, DUPLICATE_SCHEMA)
            for grouped in stage_groups
        ),
    )


def _partition_block(occurrences: Occurrences, stage: _ShuffleStage) -> pa.RecordBatch:
    duplicate_idx, first_idx = _find_duplicate_indices(occurrences)
    first_doc_idx = _find_first_document_indices(occurrences, duplicate_idx, first_idx)
    block_bucket = stage.own_bucket(splitmix64(occurrences.doc_ids[:1]))
    destinations = np.concatenate(
        [
            stage.destination(occurrences.keys[first_doc_idx], block_bucket),
            np.repeat(block_bucket, len(duplicate_idx)),
        ]
    )
    return _pack_occurrences(
        occurrences, np.concatenate([first_doc_idx, duplicate_idx]), destinations
    )


def _forward_to_next_stage(
    grouped: GroupedData, stage: _ShuffleStage, next_stage: _ShuffleStage
) -> DataFrame:
    """Build the packed rows for the next stage. Keys received only as within-block duplicates are not forwarded."""

    def forward_bucket(packed: pa.Table) -> pa.Table:
        occurrences = _unpack_occurrences(packed)
        bucket_id = packed["bucket"][0].as_py()
        first_doc_idx = _find_first_document_indices(
            occurrences, *_find_duplicate_indices(occurrences)
        )
        forward_idx = first_doc_idx[
            stage.destination(occurrences.keys[first_doc_idx], bucket_id) == bucket_id
        ]
        return pa.Table.from_batches(
            [
                _pack_occurrences(
                    occurrences,
                    forward_idx,
                    next_stage.destination(
                        occurrences.keys[forward_idx], bucket_id % stage.lanes
                    ),
                )
            ]
        )

    return grouped.applyInArrow(forward_bucket, PACKED_SCHEMA)


def _pack_occurrences(
    occurrences: Occurrences, indices: np.ndarray, destinations: np.ndarray
) -> pa.RecordBatch:
    # Downcast first, because NumPy sorts narrow integer types in linear time.
    bucket_order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    indices, destinations = indices[bucket_order], destinations[bucket_order]
    offsets = run_offsets(destinations)
    columns = [
        to_binary_array(values[indices].astype(dtype), offsets)
        for values, dtype in zip(occurrences, PACKED_DTYPES.values())
    ]
    return pa.record_batch(
        [destinations[offsets[:-1]].astype(np.int32), *columns],
        ["bucket", *PACKED_DTYPES],
    )


def _unpack_occurrences(packed: pa.Table) -> Occurrences:
    return Occurrences(
        *(
            flatten_bytes(packed[name].combine_chunks())[0].view(dtype)
            for name, dtype in PACKED_DTYPES.items()
        )
    )


def _find_bucket_duplicates(packed: pa.Table) -> pa.Table:
    occurrences = _unpack_occurrences(packed)
    duplicate_idx, first_idx = _find_duplicate_indices(occurrences)
    return pa.table(
        {
            "key": occurrences.keys[duplicate_idx].view(np.int64),
            "doc_id": occurrences.doc_ids[duplicate_idx],
            "position": occurrences.positions[duplicate_idx],
            "earlier_id": occurrences.doc_ids[first_idx],
            "earlier_position": occurrences.positions[first_idx],
        }
    )


def _find_duplicate_indices(occurrences: Occurrences) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all occurrences of duplicate keys and, for each, the index of the first occurrence."""
    sorted_keys = np.sort(occurrences.keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    duplicate_idx = np.flatnonzero(
        pc.is_in(pa.array(occurrences.keys), pa.array(duplicate_keys))
    )
    duplicate_idx = duplicate_idx[
        np.lexsort(
            (
                occurrences.positions[duplicate_idx],
                occurrences.doc_ids[duplicate_idx],
                occurrences.keys[duplicate_idx],
            )
        )
    ]
    offsets = run_offsets(occurrences.keys[duplicate_idx])
    return duplicate_idx, np.repeat(duplicate_idx[offsets[:-1]], np.diff(offsets))


def _find_first_document_indices(
    occurrences: Occurrences, duplicate_idx: np.ndarray, first_idx: np.ndarray
) -> np.ndarray:
    """Return the indices of occurrences whose key does not appear in an earlier document."""
    in_first_doc = np.ones(len(occurrences.keys), bool)
    in_first_doc[duplicate_idx] = (
        occurrences.doc_ids[duplicate_idx] == occurrences.doc_ids[first_idx]
    )
    return np.flatnonzero(in_first_doc)
