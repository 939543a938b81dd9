"""An exact Jaccard self-join of word shingle sets, using adaptive multi-match prefix filtering.

Shingles are sorted by ascending frequency. If two sets share at least ``a`` shingles, the first ``m`` of these precede
the last ``a - m`` of either set. A prefix extended by ``m - 1`` can therefore require ``m`` matches before a pair is
verified. Each document uses the ``m`` with the lowest estimated cost, and a pair requires the smaller of the two (see
Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Only the first match is found by a join. The others are
counted per pair, since a longer prefix often includes boilerplate shared by a large part of the corpus.

A document's set contains the 64-bit hashes of its distinct ``shingle_words``-word n-grams, after ASCII lowercasing.
A shorter document yields a single shingle. Null text or text without words yields an empty set, which matches nothing.
Ids are deduplicated by ``deduplicate_documents``, and other columns are ignored.
"""

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from lakestar.llm.blocks import hash_windows, hash_words, run_offsets, iter_text_blocks
from lakestar.llm.corpus import hash_partition_id, deduplicate_documents
from lakestar.llm.fingerprints import Occurrences, find_duplicate_keys
from lakestar.operators.graphs import connected_components
from lakestar.operators.lookup import broadcast_if_small, splittable_join
from lakestar.sources.scratch import (
    TemporarySteps,
    materialize,
    materialize_with_metrics,
)

MOST_MATCHES = 8

# Approximate verification cost per shingle, relative to the cost of one prefix match.
VERIFICATION_COST = 0.05

# Target number of documents per salted slice of a prefix shingle's posting list.
SLICE_ROWS = 2_000


class MAX_REQUIRED_MATCHES(NamedTuple):
    """The result of a similarity join, with identical shingle sets collapsed to one representative.

    ``members`` has each ``doc_id`` with ``n_shingles`` and its ``representative``, the minimum id with the same set.
    ``pairs`` has one row per similar pair of representatives: ``doc_id``, a greater ``other_id``, and ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> MAX_REQUIRED_MATCHES:
    """Find all document pairs with a Jaccard similarity of at least ``threshold``.

    The pair count can be quadratic in the number of near-duplicates. ``similar_groups`` avoids enumerating the pairs.
    """
    min_jaccard = _as_fraction(threshold)
    with TemporarySteps(docs.sparkSession) as steps:
        members, sets = _build_shingle_index(docs, shingle_words, min_jaccard)
        singleton_entries = _prefix_entries(sets, min_jaccard).withColumn(
            "component", col("doc_id")
        )
        return MAX_REQUIRED_MATCHES(
            steps.keep(members),
            steps.keep(
                _verify_pairs(
                    _generate_candidate_pairs(singleton_entries, min_jaccard),
                    sets,
                    min_jaccard,
                )
            ),
        )


def count_links(join_result: MAX_REQUIRED_MATCHES) -> DataFrame:
    """Return the members with ``n_links``, the number of other documents similar to each, including duplicates."""
    group_sizes = join_result.members.groupBy("representative").agg(
        count("*").alias("copies")
    )
    directed_edges = join_result.pairs.selectExpr(
        "stack(2, doc_id, other_id, other_id, doc_id) AS (representative, other_id)"
    )
    neighbor_sizes = splittable_join(
        directed_edges, group_sizes.toDF("other_id", "copies"), ["other_id"]
    ).drop("other_id")
    link_counts = (
        neighbor_sizes.unionByName(group_sizes)
        .groupBy("representative")
        .agg((F.sum("copies") - 1).alias("n_links"))
    )
    return splittable_join(join_result.members, link_counts, ["representative"])


def similar_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Documents are first compared with one hub per prefix shingle, which connects a cluster of near-duplicates in time
    linear in its size. All candidate pairs still in different components are then verified, so no edge that could
    change a component is missed.
    """
    min_jaccard = _as_fraction(threshold)
    with TemporarySteps(docs.sparkSession) as steps:
        members, sets = _build_shingle_index(docs, shingle_words, min_jaccard)
        entries = _prefix_entries(sets, min_jaccard)
        hub_pairs = (
            entries.select("doc_id", col("hub").alias("other_id"))
            .filter("doc_id != other_id")
            .distinct()
        )
        hub_components = _find_components(_verify_pairs(hub_pairs, sets, min_jaccard))
        labeled_entries = materialize(
            _with_component(entries, "doc_id", hub_components)
        )
        cross_component_edges = _verify_pairs(
            _generate_candidate_pairs(labeled_entries, min_jaccard), sets, min_jaccard
        ).select("doc_id", "other_id")
        components = _find_components(cross_component_edges.union(hub_components))
        labeled_members = _with_component(members, "representative", components)
        return steps.keep(
            labeled_members.select(
                "doc_id", "n_shingles", col("component").alias("component_id")
            )
        )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _ceil_multiply(total: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(total * ratio)`` using exact integer arithmetic."""
    return call_function(
        "div", total * ratio.numerator + ratio.denominator - 1, lit(ratio.denominator)
    )


def _min_overlap(other_size_column: str, min_jaccard: Fraction) -> Column:
    return _ceil_multiply(
        col("size") + col(other_size_column), min_jaccard / (1 + min_jaccard)
    )


def _build_shingle_index(
    docs: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the members and the sorted sets of representatives with enough shared shingles to reach the threshold."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts = deduplicate_documents(docs).select("doc_id", "text")
    digests = texts.mapInArrow(
        partial(_hash_shingle_sets, width=shingle_words),
        "doc_id long, n_shingles long, digest binary",
    )
    digests, metrics = materialize_with_metrics(digests, shingles=F.sum("n_shingles"))
    representatives = (
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"))
    )
    members = splittable_join(digests, representatives, ["digest"], "left")
    members = materialize(
        members.selectExpr(
            "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS representative"
        )
    )

    duplicate_ids = broadcast_if_small(
        members.filter("doc_id != representative").select("doc_id")
    )
    representative_texts = texts.join(duplicate_ids, "doc_id", "left_anti")
    duplicate_keys = find_duplicate_keys(
        representative_texts,
        partial(_shingle_keys, width=shingle_words),
        metrics["shingles"],
    )
    shared_shingles = duplicate_keys.groupBy("doc_id").agg(
        collect_set("key").alias("shingles")
    )
    sets_with_size = shared_shingles.join(
        members.select("doc_id", col("n_shingles").alias("size")), "doc_id"
    )
    candidate_sets = materialize(
        sets_with_size.filter(
            size("shingles") >= _ceil_multiply(col("size"), min_jaccard)
        )
    )
    return members, materialize(
        _with_prefixes(_rank_shingles_by_frequency(candidate_sets), min_jaccard)
    )


def _shingle_sets(block: pa.RecordBatch, width: int) -> list[np.ndarray]:
    words = hash_words(pc.ascii_lower(block["text"]))
    # Zero-pad each text so that shingles never span documents and a short text still yields one full shingle.
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
    shingles = hash_windows(padded, width)
    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    return [values[run_offsets(values)[:-1]] for values in sorted_shingles]


def _hash_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        sets = _shingle_sets(block, width)
        digests = [hashlib.sha256(shingles).digest() for shingles in sets]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": list(map(len, sets)),
                "digest": digests,
            }
        )


def _shingle_keys(block: pa.RecordBatch, width: int) -> Occurrences:
    sets = _shingle_sets(block, width)
    doc_ids = np.repeat(block["doc_id"].to_numpy(), list(map(len, sets)))
    return Occurrences(np.concatenate(sets), doc_ids, np.zeros(len(doc_ids), np.int32))


def _rank_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set into ``ranked`` by ``others``, the number of other sets with each shingle. Drop unshared ones."""
    postings = sets.select("doc_id", explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    postings_with_frequency = splittable_join(
        postings, frequencies, ["shingle"]
    ).repartition("doc_id")
    ranked = postings_with_frequency.groupBy("doc_id").agg(
        sort_array(collect_list(struct("others", "shingle"))).alias("ranked")
    )
    return ranked.join(sets.select("doc_id", "size"), "doc_id")


def _with_prefixes(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Choose the lowest-cost number of required ``matches`` for each set, and the resulting ``prefix`` length.

    Each prefix shingle hits one posting per other set that contains it. If a candidate requires ``m`` hits, the
    number of candidates to verify is at most the total hit count divided by ``m``.
    """
    min_overlap = _ceil_multiply(col("size"), min_jaccard)
    max_mismatches = (size("ranked") - min_overlap).cast("int")

    def estimate_cost(matches: Column) -> Column:
        posting_hits = aggregate(
            F.slice("ranked", 1, max_mismatches + matches),
            lit(0.0),
            lambda total, entry: total + entry.others,
        )
        return struct(
            (posting_hits * (1 + VERIFICATION_COST * col("size") / matches)).alias(
                "cost"
            ),
            matches.alias("n"),
        )

    match_counts = sequence(lit(1), least(lit(MOST_MATCHES), min_overlap).cast("int"))
    sets_with_matches = sets.filter(max_mismatches >= 0).withColumn(
        "matches", array_min(transform(match_counts, estimate_cost))["n"]
    )
    prefix_length = (max_mismatches + col("matches")).alias("prefix")
    return sets_with_matches.select(
        "doc_id",
        "size",
        "matches",
        prefix_length,
        col("ranked.shingle").alias("shingles"),
    )


def _prefix_entries(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return a row per document and shingle that could be its first match. ``behind`` counts the later shingles.

    A shingle's ``hub`` is the document with the fewest rarer shingles, which is the least modified of a group of
    near-duplicates. Entries positioned too late to reach the required overlap with even the smallest set are pruned.
    """
    single_match_prefix = expr("slice(shingles, 1, prefix - matches + 1)")
    entries = sets.select(
        "*", posexplode(single_match_prefix).alias("place", "shingle")
    )
    entries = entries.selectExpr(
        "shingle", "doc_id", "size", "size(shingles) - place - 1 AS behind"
    )
    shingle_stats = entries.groupBy("shingle").agg(
        expr("min(struct(size - behind, doc_id)).doc_id AS hub"),
        F.min("size").alias("smallest"),
    )
    can_reach_overlap = col("behind") + 1 >= _min_overlap("smallest", min_jaccard)
    return materialize(
        splittable_join(entries, shingle_stats, ["shingle"])
        .filter(can_reach_overlap)
        .drop("smallest")
    )


def _generate_candidate_pairs(entries: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Generate cross-component pairs whose first match leaves enough shingles to reach the required overlap.

    Only entries outside a shingle's largest component are on the probe side, so that component is never joined with
    itself. Long posting lists are salted into slices.
    """
    component_counts = entries.groupBy("shingle", "component").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil(F.sum("count") / SLICE_ROWS).alias("slices"),
        count("*").alias("components"),
    )
    multi_component_entries = materialize(
        splittable_join(entries, shingle_stats.filter("components > 1"), ["shingle"])
    )
    probes = multi_component_entries.filter("component != largest").withColumn(
        "slice", explode(expr("sequence(0, slices - 1)"))
    )
    salted_postings = multi_component_entries.select(
        "shingle",
        hash_partition_id(col("slices"), "doc_id").alias("slice"),
        col("doc_id").alias("other_id"),
        *(col(name).alias(f"other_{name}") for name in ("component", "size", "behind")),
    )
    matched = (
        splittable_join(probes, salted_postings, ["shingle", "slice"])
        .filter("other_component = largest OR other_component < component")
        .filter(
            least("behind", "other_behind") + 1
            >= _min_overlap("other_size", min_jaccard)
        )
    )
    # Order the ids before deduplicating, since the probe-side document can differ between shingles.
    return matched.selectExpr(
        "least(doc_id, other_id) AS doc_id", "greatest(doc_id, other_id) AS other_id"
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return pairs that meet the threshold, with their ``jaccard``. Join full sets only after the prefix filter."""
    pairs_with_sets = _join_both_sides(
        _filter_by_prefix_matches(pairs, sets, min_jaccard),
        sets.select("doc_id", "size", "shingles"),
    )
    overlap = size(array_intersect("shingles", "other_shingles"))
    verified_pairs = pairs_with_sets.filter(
        overlap >= _min_overlap("other_size", min_jaccard)
    )
    jaccard = overlap / (col("size") + col("other_size") - overlap)
    return verified_pairs.select("doc_id", "other_id", jaccard.alias("jaccard"))


def _filter_by_prefix_matches(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Keep pairs whose extended prefixes, truncated according to the pair's minimum overlap, have enough matches."""
    prefixes = sets.selectExpr(
        "doc_id",
        "size",
        "matches",
        "size(shingles) AS shared",
        "slice(shingles, 1, prefix) AS prefix",
    )
    required_matches = least("matches", "other_matches")
    suffix_length = _min_overlap("other_size", min_jaccard) - required_matches
    doc_prefix, other_prefix = (
        F.slice(
            f"{side}prefix",
            1,
            greatest(col(f"{side}shared") - suffix_length, lit(0)).cast("int"),
        )
        for side in ("", "other_")
    )
    matching_pairs = _join_both_sides(pairs, prefixes).filter(
        size(array_intersect(doc_prefix, other_prefix)) >= required_matches
    )
    return matching_pairs.select("doc_id", "other_id")


def _join_both_sides(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    other_rows = rows.toDF("other_id", *(f"other_{name}" for name in rows.columns[1:]))
    return splittable_join(
        splittable_join(pairs, rows, ["doc_id"]), other_rows, ["other_id"]
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.selectExpr("doc_id AS src", "other_id AS dst")
    ).select("node", "root")


def _with_component(
    rows: DataFrame, id_column: str, components: DataFrame
) -> DataFrame:
    joined = splittable_join(
        rows, components.toDF(id_column, "component"), [id_column], "left"
    )
    return joined.withColumn("component", coalesce("component", id_column))
