"""Pack tokenized documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily, longest piece first. If capacity remains, its shortest piece is swapped for the two
unpacked pieces that best fill the resulting space, provided the swap improves utilization.

Pieces are hash-partitioned into pools that are packed in parallel. Each pool is a random sample of the corpus's length
distribution, so partitioning costs only about one partially filled sequence per pool.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from lakestar.llm.blocks import (
    to_binary_array,
    enumerate_lists,
    sizes_to_offsets,
    iter_text_blocks,
)
from lakestar.llm.byte_pairs import Vocabulary, encode_texts
from lakestar.llm.corpus import (
    hash_partition_id,
    required_partitions,
    deduplicate_documents,
)
from lakestar.llm.tokenizing import ENCODING_BLOCK_BYTES
from lakestar.sources.scratch import materialize_with_metrics

POOL_PIECES = 50_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    The first piece may be shorter. Returns ``doc_id``, the zero-based ``piece`` index, the ``start`` offset in the
    document, ``length``, and the token ``ids`` as little-endian 32-bit integers. Null or empty text produces one piece
    containing only ``end_id``. Document IDs are resolved by ``deduplicate_documents``, and other columns are ignored.
    """

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, ENCODING_BLOCK_BYTES):
            encoded = encode_texts(block["text"], vocabulary)
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], end_id
            ).astype("<u4")
            token_counts = np.diff(offsets).astype(np.int64) + 1
            row, piece_index = enumerate_lists(-(-token_counts // capacity))
            stops = (token_counts[row] - 1) % capacity + 1 + piece_index * capacity
            starts = np.maximum(stops - capacity, 0)
            columns = {
                "doc_id": block["doc_id"].take(row),
                "piece": piece_index.astype(np.int32),
                "start": starts,
            }
            lengths = stops - starts
            yield pa.record_batch(
                {
                    **columns,
                    "length": lengths,
                    "ids": to_binary_array(token_ids, sizes_to_offsets(lengths)),
                }
            )

    return (
        deduplicate_documents(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize_and_split, PIECE_SCHEMA)
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Sequences are contiguous, with at most ``capacity`` tokens.

    Pieces must have a ``length`` from 1 to ``capacity`` and be unique by ``doc_id`` and ``piece``, which also break
    ties between equal lengths. Other columns are preserved unless their names conflict with an output column.
    """
    pieces_df, metrics = materialize_with_metrics(
        pieces_df.drop("sequence_id", "offset"), pieces=count("*")
    )
    n_pools = required_partitions(metrics["pieces"], pool_pieces)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        slots = sorted(
            (length, sequence_index, offset)
            for sequence_index, lengths in enumerate(
                best_two_fit(pool["length"].to_numpy(), capacity)
            )
            for length, offset in zip(lengths, accumulate(lengths, initial=0))
        )
        _, sequence_indices, offsets = np.array(slots, np.int64).T
        placement = {
            "sequence_id": sequence_indices * n_pools + pool["pool"].to_numpy(),
            "offset": offsets,
        }
        return pa.table({"doc_id": pool["doc_id"], "piece": pool["piece"], **placement})

    pooled_df = pieces_df.select(
        "doc_id",
        "piece",
        "length",
        hash_partition_id(n_pools, "doc_id", "piece").alias("pool"),
    )
    return pieces_df.join(
        pooled_df.groupBy("pool").applyInArrow(pack_pool, PLACEMENT_SCHEMA),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(parts)
    return sequences_df.select(
        "sequence_id",
        token_ids,
        expr("parts.doc_id AS doc_ids"),
        expr("parts.offset AS offsets"),
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths assigned to each sequence by best-two-fit bin packing."""
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    histogram = _LengthHistogram(lengths, capacity)
    while histogram.lengths:
        sequence, free_space = [], capacity
        while length := histogram.longest_within(free_space):
            sequence.append(histogram.take(length))
            free_space -= length
        # Skip the swap for a single-piece sequence, since that piece would just start the next sequence.
        pair = (
            histogram.best_pair_within(free_space + sequence[-1])
            if free_space and len(sequence) > 1
            else ()
        )
        if sum(pair) > sequence[-1]:
            shortest = sequence.pop()
            sequence += [histogram.take(length) for length in pair]
            histogram.put_back(shortest)
        yield sequence


class _LengthHistogram:
    """Counts of unpacked pieces by length, so the cost of each operation is independent of the number of pieces."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self.lengths = np.flatnonzero(self.counts).tolist()

    def take(self, length: int) -> int:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += 1

    def longest_within(self, free_space: int) -> int | None:
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else None

    def best_pair_within(self, free_space: int) -> tuple[int, ...]:
        """Return the two piece lengths with the largest sum that fits, if any.

        Ties go to the most balanced pair, which saves short pieces for later sequences.
        """
        lengths = np.flatnonzero(self.counts[:free_space])
        shorter = lengths[lengths <= free_space // 2][::-1]
        longer = lengths[
            np.searchsorted(lengths, free_space - shorter, side="right") - 1
        ]
        sums = np.where(
            (longer > shorter) | (self.counts[shorter] > 1), shorter + longer, 0
        )
        if not sums.any():
            return ()
        best_index = sums.argmax()
        return int(longer[best_index]), int(shorter[best_index])
