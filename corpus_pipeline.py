"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)`` that processes the full output of the previous stage. All stages
except the last preserve the columns of ``documents``.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from lakestar.llm.corpus import (
    WORD_PATTERN,
    pack_carried_columns,
    deduplicate_documents,
    unpack_carried_columns,
)
from lakestar.llm.jaccard import similar_groups
from lakestar.llm.lines import remove_repeated_lines
from lakestar.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from lakestar.llm.phrases import remove_repeated_phrases
from lakestar.llm.queries import TOXICITY_THRESHOLD, toxicity_model
from lakestar.llm.tokenizing import load_vocabulary
from lakestar.llm.toxicity import score_toxicity
from lakestar.operators.lookup import broadcast_if_small
from lakestar.session import build_session
from lakestar.sources.files import read_input
from lakestar.sources.filesystem import Folder
from lakestar.sources.scratch import TemporarySteps, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model for ``data_dir``. Rows with null or empty text are kept."""
    scored = score_toxicity(
        docs.select(pack_carried_columns(docs, "text"), "text"),
        toxicity_model(spark, data_dir),
    )
    return unpack_carried_columns(
        scored.filter(col("score") < TOXICITY_THRESHOLD).select("carried", "text"), docs
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that lose all their words."""
    return _restore_document_columns(
        remove_repeated_lines(_pack_extra_columns(docs), max_edits=1), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of near-duplicates.

    Documents match at a Jaccard similarity threshold of 0.8 over five-word shingles. Documents without words are kept.
    """
    groups = similar_groups(docs, shingle_words=5, threshold=0.8)
    duplicates = broadcast_if_small(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    return unpack_carried_columns(
        deduplicate_documents(docs).join(duplicates, "doc_id", "left_anti"), docs
    )


def drop_repeated_phrases(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, and drop documents that lose all their words."""
    return _restore_document_columns(
        remove_repeated_phrases(_pack_extra_columns(docs), window=13), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence."""
    pieces = tokenize_into_pieces(docs, load_vocabulary(), capacity=2048, end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_phrases),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_input(spark, data_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with TemporarySteps(spark) as steps:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, data_dir))
        return steps.keep(last_stage(spark, docs, data_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence. Fail fast if the output directory already exists."""
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if Folder(spark, args.output).has("."):
        parser.error(f"{args.output} already exists")
    assemble_sequences(run(spark, args.data)).write.parquet(args.output)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack pass-through columns into a struct to avoid name collisions with columns added by an operator."""
    return docs.select("doc_id", "text", pack_carried_columns(docs, "text"))


def _restore_document_columns(cleaned: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` with the cleaned text, updating ``n_chars`` if present.

    Documents that lost all their words during cleaning are dropped.
    """
    is_unchanged = col("n_removed") == 0
    retained_docs = cleaned.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    columns = ["carried", "text"]
    if "n_chars" in docs.columns:
        columns.append(
            when(is_unchanged, col("carried.n_chars"))
            .otherwise(length("text"))
            .alias("n_chars")
        )
    return unpack_carried_columns(retained_docs.select(*columns), docs)


if __name__ == "__main__":
    main()
