"""Queries that run each operator with production parameters on its full input table in a data directory.

Like the other jobs, these functions take ``(spark, data_dir)``. Most return digests and counts instead of text and
token IDs, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, sha2, size

from lakestar.llm.corpus import extract_words
from lakestar.llm.jaccard import similar_groups
from lakestar.llm.licenses import scan_licenses
from lakestar.llm.lines import remove_repeated_lines
from lakestar.llm.packing import pack_pieces, tokenize_into_pieces
from lakestar.llm.phrases import remove_repeated_phrases
from lakestar.llm.quality import score_quality, fit_ngram_weights
from lakestar.llm.search import quantize, top_k
from lakestar.llm.suffixes import remove_repeated_bytes
from lakestar.llm.tokenizing import load_vocabulary, round_trip
from lakestar.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lakestar.operators.lookup import broadcast_if_small
from lakestar.sources.files import read_input

# Documents scoring at or above this threshold are rejected as toxic.
TOXICITY_THRESHOLD = 0.7

# Holds out a third of the documents. Their labels must not be used for training.
HOLDOUT_PREDICATE = "crc32(cast(doc_id AS string)) % 3 = 1"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the base rules and its similarity to documents labelled as high quality."""
    docs = _read_texts(spark, data_dir)
    trusted_ids_df = (
        read_input(spark, data_dir, "labels")
        .filter(f"quality = 1 AND NOT {HOLDOUT_PREDICATE}")
        .select("doc_id")
    )
    return score_quality(
        docs,
        fit_ngram_weights(
            docs, docs.join(broadcast_if_small(trusted_ids_df), "doc_id", "left_semi")
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and count its significant toxic passages."""
    return score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        expr(HOLDOUT_PREDICATE).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        _read_texts(spark, data_dir),
        read_input(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_PREDICATE}"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of their four-word shingles, with a threshold of 0.85."""
    return similar_groups(
        read_input(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document, and hash the remaining words."""
    deduplicated_df = remove_repeated_phrases(_read_texts(spark, data_dir), window=13)
    remaining_words = array_join(extract_words(col("text")), " ")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_words, "kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every line that is within one edit of an earlier line, and return the remaining text."""
    deduplicated_df = remove_repeated_lines(_read_texts(spark, data_dir), max_edits=1)
    return deduplicated_df.select("doc_id", "n_lines", "n_removed", "text")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once, and hash the remaining bytes."""
    deduplicated_df = remove_repeated_bytes(_read_texts(spark, data_dir), length=400)
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _sha256(col("kept"), "kept_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses and rights statements in every document."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("detections")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both the token IDs and the decoded text."""
    return round_trip(_read_texts(spark, data_dir), load_vocabulary()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ","), "ids_sha256"),
        _sha256(col("text"), "decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product for each embedding whose ID is divisible by 100."""
    vectors_df = quantize(read_input(spark, data_dir, "embeddings"), scale=1024)
    return top_k(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document and pack its pieces into sequences of at most 2,048 tokens."""
    pieces_df = tokenize_into_pieces(
        _read_texts(spark, data_dir), load_vocabulary(), capacity=2048, end_id=0
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(value: Column, name: str) -> Column:
    return sha2(value, 256).alias(name)
