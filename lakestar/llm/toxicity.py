"""Detect toxic passages as maximal scoring segments of token log-odds, and use them to score documents.

A lexicon of terms overrepresented in toxic texts is learned from labelled documents, with log-odds smoothed by a
Dirichlet prior. All other tokens score slightly below zero. A linear scan finds all maximal scoring segments, so a
short toxic passage is detected even in a long document. Significance is tested against the extreme-value distribution
of segment scores in clean texts, and the combined evidence is mapped to a probability.

Tokens are lowercased runs of letters, marks and digits. Scores depend only on the text.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    greatest,
    lit,
    log,
    size,
    xxhash64,
)

from lakestar.llm.blocks import (
    LEADING_BYTE_MASKS,
    HashedWords,
    hash_windows,
    hash_words,
    iter_text_blocks,
)
from lakestar.llm.corpus import (
    pack_carried_columns,
    hash_partition_id,
    extend_schema,
    deduplicate_documents,
    unpack_carried_columns,
)
from lakestar.llm.segments import (
    NullDistribution,
    Segment,
    combine_evidence,
    fit_logistic_curve,
    is_significant,
    logistic,
    find_maximal_segments,
)
from lakestar.operators.lookup import broadcast_if_small
from lakestar.sources.scratch import TemporarySteps, materialize

MAX_EXAMPLES = 200_000

# Dirichlet pseudocount per term, split between the classes in proportion to their overall token counts.
PRIOR_PSEUDOCOUNT = 1.0

# A term is added to the lexicon only if its log-odds and likelihood-ratio (G) statistic both meet these thresholds.
MIN_LOG_ODDS = 2.5
MIN_G_STATISTIC = 20.0

# Words too rare to score individually are pooled by byte prefix, longest stem first. Length 0 means the whole word.
STEM_BYTES = (8, 7, 6, 5, 4)

# Hold out 1 in N examples from a preliminary lexicon, so that calibration uses the scores of unseen texts.
CALIBRATION_SHARE = 4

IS_TOKEN_BYTE = np.array([value >= 128 or chr(value).isalnum() for value in range(256)])
NON_ASCII_SEPARATOR_PATTERN = r"[^\pL\pM\pN\x00-\x7f]"

PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "score": pa.float64(),
        "e_value": pa.float64(),
    }
)
PREDICTION_TYPE = pa.struct({"score": pa.float64(), "passages": pa.list_(PASSAGE_TYPE)})
PREDICTION_SCHEMA = "score double, passages array<struct<start: long, stop: long, score: double, e_value: double>>"


class Lexicon(NamedTuple):
    """A ``terms`` table (``stem_bytes``, ``term``, ``log_odds``) and the background log-odds for unmatched tokens."""

    terms: pa.Table
    background: float


class ToxicityModel(NamedTuple):
    """A lexicon, the null distribution of its segment scores, and a logistic curve mapping evidence to probability."""

    lexicon: Lexicon
    law: NullDistribution
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents, sampled by hash, whose ``toxic`` value in ``labels`` is 0 or 1.

    Documents with conflicting labels are treated as toxic. Exact and most near duplicates are removed so that their
    neutral words are not learned as toxic. If either class is missing, the lexicon is empty and all texts get the same
    score. Only the lexicon of this bounded sample and a histogram are collected to the driver.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    with TemporarySteps(docs.sparkSession):
        sampled_labels = materialize(
            valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        sample = materialize(
            deduplicate_documents(docs)
            .drop("carried")
            .join(broadcast_if_small(sampled_labels), "doc_id")
        )
        examples = _deduplicate_examples(sample)
        partial_counts = examples.mapInArrow(
            _count_document_frequencies,
            "word long, head long, withheld boolean, toxic long, seen long",
        )
        word_counts = materialize(
            partial_counts.groupBy("word", "head", "withheld").agg(*_sum_counts())
        )
        train_lexicon = _fit_lexicon(word_counts.filter("NOT withheld"))
        return ToxicityModel(
            _fit_lexicon(word_counts),
            *_calibrate(examples.filter("withheld"), train_lexicon),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability (``score``) and the statistically significant ``passages`` to each row.

    Each passage has a half-open token range, its summed log-odds and its E-value. Null and empty texts have no
    passages and get the same score as any text without evidence. Other columns are preserved unless their names
    conflict with an output column. Runs in a single pass with no shuffle.
    """

    def predict(n_tokens: int, segments: list[Segment]) -> tuple:
        neg_log_e_values = model.law.surprise(
            [segment.score for segment in segments], n_tokens
        )
        passages = [
            (*segments[i], np.exp(-neg_log_e_values[i]))
            for i in np.flatnonzero(is_significant(neg_log_e_values))
        ]
        return (
            float(
                logistic(
                    model.intercept + model.slope * combine_evidence(neg_log_e_values)
                )
            ),
            passages,
        )

    def predict_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            predictions = pa.array(
                [predict(*result) for result in _scan(block["text"], model.lexicon)],
                PREDICTION_TYPE,
            )
            yield pa.record_batch(
                [*block.columns, *predictions.flatten()],
                [*block.column_names, *PREDICTION_TYPE.names],
            )

    packed_df = docs.select(pack_carried_columns(docs, "text"), "text")
    return unpack_carried_columns(
        packed_df.mapInArrow(
            predict_blocks, extend_schema(packed_df, PREDICTION_SCHEMA)
        ),
        docs,
    )


def _tokenize(texts: pa.Array) -> HashedWords:
    return hash_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        IS_TOKEN_BYTE,
    )


def _scan(texts: pa.Array, lexicon: Lexicon) -> Iterator[tuple[int, list[Segment]]]:
    """Yield each text's token count and maximal segments. Tokens are scored by their most specific matching term."""
    tokens = _tokenize(texts)
    scores_by_level = []
    for stem_bytes in (0, *STEM_BYTES):
        terms = lexicon.terms.filter(pc.equal(lexicon.terms["stem_bytes"], stem_bytes))
        keys = (
            tokens.heads & LEADING_BYTE_MASKS[stem_bytes]
            if stem_bytes
            else tokens.hashes
        )
        scores_by_level.append(
            terms["log_odds"].take(
                pc.index_in(keys.view(np.int64), terms["term"].combine_chunks())
            )
        )
    scores = pc.coalesce(*scores_by_level, lexicon.background).to_numpy()
    for start, stop in pairwise(tokens.offsets.tolist()):
        yield stop - start, find_maximal_segments(scores[start:stop])


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and 5-gram MinHash, which near duplicates usually share. Flag holdouts as ``withheld``."""

    def compute_min_hashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tokens = _tokenize(block["text"])
            hashes_by_doc = np.split(tokens.hashes, tokens.offsets[1:-1])
            min_hashes = [
                hash_windows(hashes, min(5, len(hashes)))
                .view(np.int64)
                .min(initial=2**63 - 1)
                for hashes in hashes_by_doc
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "toxic": block["toxic"],
                    "sketch": min_hashes,
                }
            )

    sketches = sample.mapInArrow(
        compute_min_hashes, "doc_id long, toxic boolean, sketch long"
    )
    deduplicated_df = sketches.groupBy("sketch", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    splits = materialize(
        deduplicated_df.select(
            "doc_id",
            (hash_partition_id(CALIBRATION_SHARE, "sketch") == 0).alias("withheld"),
        )
    )
    return sample.join(broadcast_if_small(splits), "doc_id")


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per block, in all examples (``seen``) and in toxic ones (``toxic``)."""
    for block in iter_text_blocks(batches):
        tokens = _tokenize(block["text"])
        doc_metadata = block.drop_columns("text").take(
            np.repeat(np.arange(len(block)), np.diff(tokens.offsets))
        )
        word_columns = {
            "word": tokens.hashes.view(np.int64),
            "head": tokens.heads.view(np.int64),
        }
        token_rows = pa.table(
            {
                **word_columns,
                **dict(zip(doc_metadata.column_names, doc_metadata.columns)),
            }
        )
        distinct_rows = token_rows.group_by(
            token_rows.column_names, use_threads=False
        ).aggregate([])
        counts = distinct_rows.group_by(["word", "head", "withheld"], use_threads=False)
        counts = counts.aggregate([("toxic", "sum"), ("toxic", "count")])
        counts = counts.set_column(3, "toxic", counts["toxic_sum"].cast(pa.int64()))
        yield from counts.rename_columns({"toxic_count": "seen"}).to_batches()


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "seen")]


def _fit_lexicon(word_counts: DataFrame) -> Lexicon:
    total_toxic, total_seen = (
        total or 0 for total in word_counts.agg(*_sum_counts()).first()
    )
    toxic_rate = (total_toxic + 1) / (total_seen + 2)
    toxic = col("toxic")
    clean = col("seen") - col("toxic")
    seen = col("seen")
    log_odds = log(
        (toxic / toxic_rate + PRIOR_PSEUDOCOUNT)
        / (clean / (1 - toxic_rate) + PRIOR_PSEUDOCOUNT)
    )
    g_statistic = 2 * sum(
        count * log(greatest(count, lit(1)) / (seen * expected_rate))
        for count, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    is_predictive = (log_odds >= MIN_LOG_ODDS) & (g_statistic >= MIN_G_STATISTIC)

    terms_by_level = []
    term_counts = word_counts.groupBy(col("word").alias("term"), "head").agg(
        *_sum_counts()
    )
    for stem_bytes in (0, *STEM_BYTES):
        if stem_bytes:
            stem = col("head").bitwiseAND(
                int(LEADING_BYTE_MASKS.view(np.int64)[stem_bytes])
            )
            term_counts = (
                term_counts.filter(~is_predictive)
                .groupBy(stem.alias("head"))
                .agg(*_sum_counts())
                .withColumn("term", col("head"))
            )
        selected_terms = term_counts.filter(is_predictive).withColumns(
            {"stem_bytes": lit(stem_bytes), "log_odds": log_odds}
        )
        terms_by_level.append(selected_terms.drop("head"))
    terms = reduce(DataFrame.unionByName, terms_by_level).toArrow()

    other_toxic = total_toxic - terms["toxic"].to_numpy().sum()
    other_seen = total_seen - terms["seen"].to_numpy().sum()
    background_odds = (other_toxic / toxic_rate + PRIOR_PSEUDOCOUNT) / (
        (other_seen - other_toxic) / (1 - toxic_rate) + PRIOR_PSEUDOCOUNT
    )
    return Lexicon(
        terms.select(["stem_bytes", "term", "log_odds"]),
        min(float(np.log(background_odds)), 0.0),
    )


def _calibrate(
    holdout_df: DataFrame, lexicon: Lexicon
) -> tuple[NullDistribution, float, float]:
    """Fit the null distribution on the clean holdout examples, then the logistic curve on all holdout examples.

    The null distribution is estimated from the amount by which segment scores exceed ``MIN_LOG_ODDS``.
    """

    def score_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            token_counts, segments_by_doc = zip(*_scan(block["text"], lexicon))
            scores = pa.array(
                [
                    [segment.score for segment in segments]
                    for segments in segments_by_doc
                ],
                pa.list_(pa.float64()),
            )
            yield pa.record_batch(
                {"toxic": block["toxic"], "n_tokens": token_counts, "scores": scores}
            )

    scored_df = materialize(
        holdout_df.mapInArrow(
            score_segments, "toxic boolean, n_tokens long, scores array<double>"
        )
    )
    excess = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + score - MIN_LOG_ODDS
    )
    totals = scored_df.filter("NOT toxic").agg(
        F.sum("n_tokens"), F.sum(size("scores")), F.sum(excess.cast("dec(20,6)"))
    )
    n_tokens, n_segments, total_excess = (float(total or 0) for total in totals.first())
    # Smooth with one pseudo-segment towards a decay rate of 1, the theoretical rate for exact log-odds.
    null_dist = NullDistribution(
        (n_segments + 1) / (n_tokens + 1),
        (n_segments + 1) / (total_excess + 1),
        MIN_LOG_ODDS,
    )

    def bin_evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = (
                combine_evidence(null_dist.surprise(row["scores"], row["n_tokens"]))
                for row in batch.to_pylist()
            )
            yield pa.record_batch(
                {
                    "level": [float(f"{value:.2g}") for value in evidence],
                    "toxic": batch["toxic"],
                }
            )

    # Exclude examples with no segments: they measure lexicon coverage rather than how predictive a segment is.
    histogram = (
        scored_df.mapInArrow(bin_evidence, "level double, toxic boolean")
        .filter("level > 0")
        .groupBy("level")
    )
    counts = sorted(histogram.agg(count_if("toxic"), F.count("*")).collect())
    return null_dist, *fit_logistic_curve(*np.array(counts, float).reshape(-1, 3).T)
