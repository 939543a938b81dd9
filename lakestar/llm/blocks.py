"""Array helpers for tasks that process one block of texts at a time.

Nested lists use Arrow's flat layout: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 * 1024 * 1024

IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])

# LEADING_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """The 64-bit hash and first eight bytes of each word, plus the word offsets of each text."""

    hashes: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole rows. A block's ``text`` exceeds ``block_bytes`` by at most its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // block_bytes)
        ):
            yield batch.slice(start, stop - start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one list."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal consecutive values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, given the list sizes."""
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - sizes_to_offsets(sizes)[list_indices],
    )


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a 64-bit bijection in which every input bit affects all output bits."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_words(texts: pa.Array, is_word_byte: np.ndarray = IS_WORD_BYTE) -> HashedWords:
    """Find and hash the maximal runs of word bytes in each text."""
    data, offsets = flatten_bytes(texts)
    in_word = is_word_byte.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    sizes = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts

    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    chunk_counts = (sizes + 7) // 8
    word_idx, chunk_idx = enumerate_lists(chunk_counts)
    bytes_left = sizes[word_idx] - 8 * chunk_idx
    chunks = (
        uint64_view[starts[word_idx] + 8 * chunk_idx]
        & LEADING_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    first_chunk_idx = sizes_to_offsets(chunk_counts)[:-1]
    hashes = np.add.reduceat(
        splitmix64(chunks + bytes_left.astype(np.uint64) * GOLDEN_RATIO),
        first_chunk_idx,
    )
    return HashedWords(
        hashes, chunks[first_chunk_idx], np.searchsorted(starts, offsets)
    )


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two shorter windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``width`` hashes."""
    return reduce_sliding_windows(hashes, width, _combine_hashes)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * GOLDEN_RATIO
    combined ^= combined >> np.uint64(29)
    combined += right
    return combined
