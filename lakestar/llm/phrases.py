"""Remove passages duplicated from an earlier document, using sharded Aho-Corasick automata.

1. Fingerprint all word windows to find candidate duplicate passages, each with an earlier document as its source.
2. Extract the text of each passage from its source document.
3. Partition the corpus into shards. Each shard builds an automaton from its candidate passages and scans all of its
   documents to locate every occurrence.

A shard only needs the passages that occur in its own documents, so the work scales linearly with corpus size, and a
passage shared by most documents is distributed across shards with them instead of causing skew.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, struct

from lakestar.llm.blocks import (
    enumerate_lists,
    hash_windows,
    hash_words,
    merge_spans,
    sizes_to_offsets,
    iter_text_blocks,
)
from lakestar.llm.corpus import (
    TYPICAL_WORD_BYTES,
    WORD_PATTERN,
    hash_partition_id,
    required_partitions,
    extend_schema,
    count_text_bytes,
    deduplicate_documents,
    unpack_carried_columns,
)
from lakestar.llm.fingerprints import Occurrences, find_duplicate_keys
from lakestar.operators.lookup import splittable_join
from lakestar.sources.scratch import TemporarySteps, materialize

SHARD_BYTES = 4 * 1024 * 1024

# An automaton uses about 70 bytes per character. A shard whose passages exceed this limit builds several sequentially.
AUTOMATON_CHARACTERS = 1_000_000

# A source document referenced by many shards is read by one task per group of this many shards.
SHARDS_PER_READING = 256

# Longer words are replaced with their SHA-256 digest to bound the automaton depth.
MAX_UNHASHED_WORD_BYTES = 128

RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"
SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": SPAN_LIST_TYPE,
    }
)


def remove_repeated_phrases(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ID.

    Returns the documents with their remaining ``text``, original ``n_words``, ``n_removed``, and ``removed_spans`` as
    half-open ranges of word positions. Windows are compared against the original input. Words must match exactly,
    ignoring the whitespace between them, and the remaining text keeps its layout. Fingerprint matches are verified
    before removal, so a 64-bit hash collision can only cause one window to be missed.

    Null text, empty text and text shorter than the window are unchanged, as is a passage that repeats only within its
    first document. Document IDs are resolved by ``deduplicate_documents``. Other columns are preserved unless their
    names conflict with an output column.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus_df = deduplicate_documents(docs)
    texts_df = corpus_df.select("doc_id", "text")
    total_bytes = count_text_bytes(texts_df)
    shard_id = hash_partition_id(
        required_partitions(total_bytes, shard_bytes), "doc_id"
    ).alias("shard")
    with TemporarySteps(docs.sparkSession) as steps:
        duplicates_df = find_duplicate_keys(
            texts_df,
            partial(_window_keys, window=window),
            total_bytes // TYPICAL_WORD_BYTES,
        )
        candidates_df = materialize(
            duplicates_df.filter("earlier_id < doc_id").drop("key")
        )
        sources_df = splittable_join(
            _group_requests_by_source(candidates_df.select("*", shard_id)),
            texts_df,
            ["doc_id"],
        )
        passages_df = steps.keep(
            sources_df.mapInArrow(
                partial(_extract_passages, window=window),
                "shard long, source_id long, passage binary",
            )
        )
    shards = (
        corpus_df.select("*", shard_id)
        .groupBy("shard")
        .cogroup(passages_df.groupBy("shard"))
    )
    schema = extend_schema(corpus_df.select("doc_id", "carried"), RESULT_SCHEMA)
    return unpack_carried_columns(shards.applyInArrow(_deduplicate_shard, schema), docs)


def _window_keys(block: pa.RecordBatch, window: int) -> Occurrences:
    words = hash_words(block["text"])
    row, position = enumerate_lists(np.maximum(np.diff(words.offsets) - window + 1, 0))
    keys = hash_windows(words.hashes, window)[words.offsets[row] + position]
    return Occurrences(keys, block["doc_id"].to_numpy()[row], position)


def _group_requests_by_source(candidates_df: DataFrame) -> DataFrame:
    """Group shard ``requests`` by source ``doc_id``. Bit ``i`` of the ``windows`` bitmask selects window ``start + i``.

    Windows that are consecutive in both the source and the later document share a request and form one passage.
    """
    start = expr("earlier_position - position % 64").alias("start")
    requests_df = candidates_df.groupBy(
        "shard", "doc_id", expr("position div 64"), "earlier_id", start
    ).agg(expr("bit_or(shiftleft(1L, position % 64))").alias("windows"))
    request_groups = requests_df.groupBy(
        "earlier_id", expr(f"shard div {SHARDS_PER_READING}")
    )
    source_requests_df = request_groups.agg(
        collect_set(struct("shard", "start", "windows")).alias("requests")
    )
    return source_requests_df.select(col("earlier_id").alias("doc_id"), "requests")


def _extract_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    passage_type = pa.struct(
        {"shard": pa.int64(), "source_id": pa.int64(), "passage": pa.binary()}
    )
    for block in iter_text_blocks(batches):
        for source in block.to_pylist():
            words = _split_and_hash_long_words(source["text"])
            passages = [
                (
                    request["shard"],
                    source["doc_id"],
                    _join_with_padding(words[first : last + window]),
                )
                for request in source["requests"]
                for first, last in _find_set_bit_runs(
                    request["windows"], request["start"]
                )
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(passages, passage_type))


def _find_set_bit_runs(bitmask: int, start: int) -> list[tuple[int, int]]:
    """Return the first and last position of each run of set bits, with the least significant bit at ``start``."""
    return [
        (start + run.start(), start + run.end() - 1)
        for run in re.finditer("1+", f"{bitmask % 2**64:b}"[::-1])
    ]


def _split_and_hash_long_words(text: str | None) -> list[bytes]:
    words = (text or "").encode().split()
    if max(map(len, words), default=0) <= MAX_UNHASHED_WORD_BYTES:
        return words
    # Words never contain tabs, so the tab prefix keeps a digest from colliding with a real word.
    return [
        (
            word
            if len(word) <= MAX_UNHASHED_WORD_BYTES
            else b"\t" + hashlib.sha256(word).hexdigest().encode()
        )
        for word in words
    ]


def _join_with_padding(words: list[bytes]) -> bytes:
    """Join words with one space on either side of each, so that only whole words can match."""
    return b" ".join([b"", *words, b""])


def _deduplicate_shard(docs: pa.Table, passages: pa.Table) -> pa.Table:
    doc_ids = docs["doc_id"].to_pylist()
    texts = docs["text"].to_pylist()
    normalized_texts = [
        _join_with_padding(_split_and_hash_long_words(text)).decode("latin-1")
        for text in texts
    ]
    matches = [[] for _ in texts]
    for automaton in _build_automata(passages):
        for doc_id, normalized_text, doc_matches in zip(
            doc_ids, normalized_texts, matches
        ):
            doc_matches += [
                (end - span_length, end)
                for end, (source_id, span_length) in automaton.iter(normalized_text)
                if source_id < doc_id
            ]
    results = pa.array(map(_cut, texts, normalized_texts, matches), RESULT_TYPE)
    return pa.table(
        [docs["doc_id"], docs["carried"], *results.flatten()],
        ["doc_id", "carried", *RESULT_TYPE.names],
    )


def _build_automata(passages: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Yield automata that map each passage to its earliest source ID and the distance between its outer spaces."""
    earliest_sources = passages.group_by("passage", use_threads=False).aggregate(
        [("source_id", "min")]
    )
    for block in iter_text_blocks(
        earliest_sources.rename_columns({"passage": "text"}).to_batches(),
        AUTOMATON_CHARACTERS,
    ):
        automaton = ahocorasick.Automaton()
        for passage, source_id in zip(
            block["text"].to_pylist(), block["source_id_min"].to_pylist()
        ):
            automaton.add_word(passage.decode("latin-1"), (source_id, len(passage) - 1))
        automaton.make_automaton()
        yield automaton


def _cut(
    text: str | None, normalized_text: str, matches: list[tuple[int, int]]
) -> tuple:
    """Remove matched spans from one document and return its result row.

    Each match is a pair of offsets to the spaces that delimit it in ``normalized_text``.
    """
    n_words = normalized_text.count(" ") - 1
    if not matches:
        return text, n_words, 0, []
    space_offsets = sizes_to_offsets(
        [len(word) + 1 for word in normalized_text[1:-1].split(" ")]
    )
    starts, stops = merge_spans(*np.searchsorted(space_offsets, np.array(matches).T))
    spans = list(zip(starts.tolist(), stops.tolist()))
    # Parts alternate between whitespace and words. Around a removed span, prefer the separator with a line break.
    parts = re.split(f"({WORD_PATTERN})", text)
    for start, stop in spans:
        before, after = parts[2 * start], parts[2 * stop]
        parts[2 * start : 2 * stop + 1] = [""] * (2 * (stop - start) + 1)
        if 0 < start and stop < n_words:
            parts[2 * start] = after if "\n" in after else before
    return "".join(parts), n_words, int((stops - starts).sum()), spans
