"""Remove near-duplicate lines within a bounded edit distance, using a join on deletion neighbourhoods.

A variant of a line is the text left after deleting characters, together with the gap positions. A gap can also be
empty, to align with a character inserted in the other line. Two lines are within edit distance ``k`` if and only if
they share a variant with ``k`` gaps. All lines that share a variant are therefore near-duplicates, so each is compared
with just one earlier line, regardless of the group size.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    explode,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from lakestar.llm.blocks import enumerate_lists, sizes_to_offsets, splitmix64
from lakestar.llm.corpus import (
    WORD_PATTERN,
    let,
    count_text_bytes,
    deduplicate_documents,
    unpack_carried_columns,
)
from lakestar.llm.fingerprints import Occurrences, find_duplicate_keys
from lakestar.operators.lookup import broadcast_if_small, splittable_join
from lakestar.sources.scratch import TemporarySteps, materialize

# Marks a gap in a variant. This character never occurs within a line.
GAP_MARKER = "\n"

# Each character produces two keys, so these blocks are smaller than in jobs with one key per word.
VARIANT_BLOCK_BYTES = 256 * 1024

LINE_KEY = ["doc_id", "line_no"]


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line within ``max_edits`` character insertions, deletions or substitutions of an earlier line.

    Lines are split on ``\\n``, ordered by ``doc_id`` and line number, and compared against the original input. Returns
    the documents with their remaining ``text``, original ``n_lines``, ``n_removed``, and zero-based line numbers in
    ``removed_lines``. A line of ``n`` characters has about ``(2n) ** max_edits`` variants, so values above 1 are only
    practical for short lines.

    Lines with no words are always kept. Null text stays null and has no lines. Document IDs are resolved by
    ``deduplicate_documents``. Other columns are preserved unless their names conflict with an output column.
    """
    if max_edits < 0:
        raise ValueError("the edit bound cannot be negative")
    corpus_df = deduplicate_documents(docs)
    with TemporarySteps(docs.sparkSession) as steps:
        duplicates_df = _find_duplicate_lines(
            corpus_df.select("doc_id", "text"), max_edits
        )
        removals_df = steps.keep(
            duplicates_df.groupBy("doc_id").agg(
                sort_array(collect_set("line_no")).alias("removed")
            )
        )
    joined_df = corpus_df.join(
        broadcast_if_small(removals_df), "doc_id", "left"
    ).select(
        "doc_id",
        "carried",
        split("text", "\n").alias("lines"),
        expr("coalesce(removed, array()) AS removed"),
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, array_size(lines) - 1), removed), place -> lines[place])"
    )
    result_df = joined_df.select(
        "doc_id",
        "carried",
        array_join(remaining_lines, "\n").alias("text"),
        expr("bigint(coalesce(array_size(lines), 0)) AS n_lines"),
        expr("bigint(size(removed)) AS n_removed"),
        col("removed").alias("removed_lines"),
    )
    return unpack_carried_columns(result_df, docs)


def _find_duplicate_lines(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of lines to remove. Exact duplicates share variants, so only the earliest generates them."""
    lines = texts_df.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    nonblank_df = lines.filter(col("text").rlike(WORD_PATTERN)).withColumn(
        "size", length("text")
    )
    digest = substring(unhex(sha2("text", 256)), 1, 16).alias("digest")
    signatures_df = materialize(
        nonblank_df.select(
            *LINE_KEY, digest, _segment_keys(max_edits).alias("segments")
        )
    )
    earliest_df = signatures_df.groupBy("digest").agg(
        F.min(struct(*LINE_KEY)).alias("earliest")
    )
    is_exact_duplicate = (struct(*LINE_KEY) != col("earliest")).alias("is_copy")
    signatures_df = materialize(
        splittable_join(signatures_df, earliest_df, ["digest"]).select(
            *LINE_KEY, "segments", is_exact_duplicate
        )
    )

    candidates_df = materialize(
        _fetch_line_text(
            _find_lines_with_shared_segment(signatures_df.filter("NOT is_copy")),
            texts_df,
        )
    )
    return (
        signatures_df.filter("is_copy")
        .select(*LINE_KEY)
        .unionByName(_find_near_duplicates(candidates_df, max_edits))
    )


def _segment_keys(max_edits: int) -> Column:
    """Return segment hashes used as blocking keys, so variants are only generated for candidate lines.

    Any two lines within ``max_edits`` share at least one key. If the shorter line is split into ``max_edits + 1``
    segments, at least one is unedited, and only the preceding edits shift its position in the longer line. Each line
    is treated as the longer one for every possible ``length_diff``, including zero.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = f"(size - {length_diff})"
        for segment in range(max_edits + 1):
            start, stop = (
                f"{shorter_length} * {boundary}L div {max_edits + 1}"
                for boundary in (segment, segment + 1)
            )
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                segment_text = (
                    f"substr(text, int({start} + {shift + 1}), int({stop} - {start}))"
                )
                keys.append(
                    expr(f"xxhash64({shorter_length}, {segment}, {segment_text})")
                )
    return array_distinct(array(*keys))


def _find_lines_with_shared_segment(signatures_df: DataFrame) -> DataFrame:
    segments_df = signatures_df.select(*LINE_KEY, explode("segments").alias("segment"))
    shared_df = materialize(
        segments_df.groupBy("segment").count().filter("count > 1").select("segment")
    )
    return segments_df.join(
        broadcast_if_small(shared_df), "segment", "left_semi"
    ).select(*LINE_KEY)


def _fetch_line_text(line_keys_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    line_numbers_df = materialize(
        line_keys_df.groupBy("doc_id").agg(collect_set("line_no").alias("wanted"))
    )
    docs = texts_df.join(broadcast_if_small(line_numbers_df), "doc_id")
    selected_lines = let(
        split("text", "\n"),
        lambda lines: transform(
            "wanted", lambda i: struct(i.alias("line_no"), lines[i].alias("text"))
        ),
    )
    return docs.select("doc_id", inline(selected_lines))


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Join distinct lines on their variants and verify the edit distance of each candidate pair."""
    variants_df = lines
    for _ in range(max_edits - 1):
        variants_df = materialize(_expand_gap_variants(variants_df))
    duplicates_df = find_duplicate_keys(
        variants_df,
        _variant_keys,
        2 * count_text_bytes(variants_df),
        VARIANT_BLOCK_BYTES,
    )
    pairs_df = duplicates_df.filter(
        "doc_id != earlier_id OR position != earlier_position"
    )
    pairs_df = pairs_df.drop("key").withColumnRenamed("position", "line_no").distinct()
    earlier_df = lines.toDF("earlier_id", "earlier_position", "earlier_text")
    text_pairs_df = splittable_join(
        pairs_df.join(lines, LINE_KEY), earlier_df, ["earlier_id", "earlier_position"]
    )
    return text_pairs_df.filter(
        levenshtein("text", "earlier_text", max_edits) >= 0
    ).select(*LINE_KEY)


def _expand_gap_variants(lines: DataFrame) -> DataFrame:
    """Generate all variants with one more gap. Even steps insert an empty gap; odd steps delete a character."""
    steps_df = lines.select(
        "*", explode(sequence(lit(0), 2 * length("text"))).alias("step")
    )
    variant = overlay(
        "text", lit(GAP_MARKER), expr("int(step div 2) + 1"), col("step") % 2
    )
    return steps_df.select(*LINE_KEY, variant.alias("text")).distinct()


def _variant_keys(block: pa.RecordBatch) -> Occurrences:
    """Hash all variants with one more gap without building the variant strings.

    Each hash sums one term per (character, position) pair, so prefix sums give the parts before and after the gap.
    """
    code_points = np.frombuffer(
        "".join(block["text"].to_pylist()).encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(block["text"]).to_numpy()
    offsets = sizes_to_offsets(lengths)
    positions = enumerate_lists(lengths)[1]
    prefix_sums = [
        np.insert(np.cumsum(_positional_hash(code_points, positions + shift)), 0, 0)
        for shift in (0, 1)
    ]
    keys, rows = [], []
    for gap_width in (0, 1):
        row, position = enumerate_lists(lengths + 1 - gap_width)
        gap = offsets[row] + position
        shifted_sums = prefix_sums[1 - gap_width]
        prefix_hash = prefix_sums[0][gap] - prefix_sums[0][offsets[row]]
        suffix_hash = shifted_sums[offsets[row + 1]] - shifted_sums[gap + gap_width]
        keys.append(
            prefix_hash + _positional_hash(ord(GAP_MARKER), position) + suffix_hash
        )
        rows.append(row)
    row = np.concatenate(rows)
    return Occurrences(
        np.concatenate(keys),
        block["doc_id"].to_numpy()[row],
        block["line_no"].to_numpy()[row],
    )


def _positional_hash(
    code_points: np.ndarray | int, positions: np.ndarray
) -> np.ndarray:
    return splitmix64(positions << 32 | code_points)
