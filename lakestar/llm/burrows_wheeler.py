"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

A BWT has one row per suffix, in sorted order. Every string ends in a unique terminator that sorts before all bytes,
so the first rows are the terminators, in string order, and no common prefix crosses a string boundary.

The merge follows Holt and McMillan (2014) and Egidi and Manzini (2017). The interleave starts as the concatenation of
the shards. Each pass splits the buckets of tied suffixes by the buckets of their successor rows. Rows within a shard
keep their relative order, so a pass only merges sorted runs, and singleton buckets are skipped in later passes.
This implementation uses prefix doubling, so a prefix length of 400 takes nine passes instead of 400.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lakestar.llm.blocks import sizes_to_offsets


class BurrowsWheelerTransform(NamedTuple):
    """The byte preceding each row's suffix, and the rows of whole strings, which have no preceding byte."""

    preceding: np.ndarray
    whole_rows: np.ndarray


class MergedSuffixes(NamedTuple):
    """The suffixes of several shards, sorted up to the merge depth.

    ``string`` is each suffix's string index across all shards, and ``length`` is the suffix length. ``common_prefix``
    is the length of the longest common prefix (LCP) with the previous suffix: the full depth if they match that far,
    and otherwise rounded down to a power of two.
    """

    string: np.ndarray
    length: np.ndarray
    common_prefix: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard's strings, sorting the suffixes by prefix doubling."""
    num_strings = len(offsets) - 1
    symbols = np.insert(
        data.astype(np.int32) + num_strings, offsets[1:], np.arange(num_strings)
    )
    buckets, depth = _SuffixBuckets(symbols), 1
    while len(buckets.tied_rows):
        buckets.split(buckets.block_of[buckets.tied_rows + depth], kind="quicksort")
        depth *= 2
    preceding = symbols[buckets.order - 1] - num_strings
    return BurrowsWheelerTransform(
        preceding.astype(np.uint8), np.flatnonzero(preceding < 0)
    )


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedSuffixes:
    """Interleave the rows of the shards by their first ``depth`` bytes, using only the BWTs."""
    symbols, successors = _first_symbols_and_successors(shards)
    interleave = _SuffixBuckets(symbols)
    lcp = np.zeros(len(symbols), np.int32)
    prefix_len, jumps = 1, {1: successors}
    lcp[interleave.tied_with_previous()] = prefix_len
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        lookahead_rows = interleave.tied_rows
        for distance, jump in jumps.items():
            lookahead_rows = jump[lookahead_rows] if step & distance else lookahead_rows
        interleave.split(interleave.block_of[lookahead_rows], kind="stable")
        if 2 * prefix_len < depth:
            doubled = jumps[prefix_len][jumps[prefix_len]]
            jumps = {
                distance: jump for distance, jump in jumps.items() if depth & distance
            } | {2 * prefix_len: doubled}
        prefix_len += step
        lcp[interleave.tied_with_previous()] = prefix_len
    end_rows, lengths = _find_suffix_ends(successors)
    return MergedSuffixes(
        symbols[end_rows[interleave.order]], lengths[interleave.order], lcp
    )


class _SuffixBuckets:
    """A row ``order`` partitioned into buckets of tied suffixes. Each bucket is identified by its start position."""

    def __init__(self, symbols: np.ndarray):
        self.order = np.argsort(
            symbols.astype(np.min_scalar_type(symbols.max())), kind="stable"
        ).astype(np.int32)
        self.block_of = np.empty(len(symbols), np.int32)
        self.tied_slots = np.arange(len(symbols), dtype=np.int32)
        self._cut(self.order, symbols[self.order])

    def split(self, keys: np.ndarray, kind: str) -> None:
        """Sort and split each bucket by the keys of its rows. NumPy's stable sort detects and merges sorted runs."""
        keys = self.block_of[self.tied_rows].astype(np.int64) << 32 | keys
        sort_order = np.argsort(keys, kind=kind)
        self.order[self.tied_slots] = rows = self.tied_rows[sort_order]
        self._cut(rows, keys[sort_order])

    def tied_with_previous(self) -> np.ndarray:
        """Return the positions that do not start a bucket."""
        return self.tied_slots[~self._opens_block]

    def _cut(self, rows: np.ndarray, keys: np.ndarray) -> None:
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        self.block_of[rows] = np.maximum.accumulate(self.tied_slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        self.tied_slots, self.tied_rows, self._opens_block = (
            self.tied_slots[tied],
            rows[tied],
            is_boundary[tied],
        )


def _first_symbols_and_successors(
    shards: Sequence[BurrowsWheelerTransform],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol and successor (the row of the suffix one byte shorter), across all shards.

    Both follow from the LF mapping: equal bytes have the same relative order in the first and last columns of a BWT.
    A terminator's symbol is its string index, and it is its own successor.
    """
    string_offsets = sizes_to_offsets([len(shard.whole_rows) for shard in shards])
    row_offsets = sizes_to_offsets([len(shard.preceding) for shard in shards])
    symbols, successors = np.empty((2, row_offsets[-1]), np.int32)
    for shard, string_offset, row_offset in zip(shards, string_offsets, row_offsets):
        preceding = shard.preceding.astype(np.int16)
        preceding[shard.whole_rows] = -1
        next_rows = np.argsort(preceding, kind="stable")
        rows = slice(row_offset, row_offset + len(next_rows))
        end_rows = np.arange(len(shard.whole_rows))
        symbols[rows], successors[rows] = (
            string_offsets[-1] + preceding[next_rows],
            row_offset + next_rows,
        )
        symbols[row_offset + end_rows], successors[row_offset + end_rows] = (
            string_offset + end_rows,
            row_offset + end_rows,
        )
    return symbols, successors


def _find_suffix_ends(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's terminator row and the distance to it by pointer doubling."""
    pointers = successors
    distance = (successors != np.arange(len(successors))).astype(np.int32)
    while (next_distance := distance[pointers]).any():
        pointers = pointers[pointers]
        distance = distance + next_distance
    return pointers, distance
