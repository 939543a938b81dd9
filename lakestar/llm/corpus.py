"""Shared helpers for corpus operators: document deduplication, word tokenization and passthrough columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from lakestar.operators.lookup import broadcast_if_small
from lakestar.operators.schema import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Includes the separator. Used only to estimate the number of hash buckets.
TYPICAL_WORD_BYTES = 6


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words, preserving order. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``text`` and all other columns in the ``carried`` struct.

    Rows with a null id are dropped. Among rows with the same id, the one with the greatest text in sort order is
    kept. Only the ids are shuffled to detect duplicates.
    """
    typed_cols = expr("bigint(doc_id) AS doc_id"), expr("string(text) AS text")
    valid_docs = docs.select(*typed_cols, pack_carried_columns(docs, "text")).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.count():
        return valid_docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    carried_agg = max_by("carried", struct("text", to_json("carried"))).alias("carried")
    deduplicated = (
        valid_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), carried_agg)
    )
    return valid_docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        deduplicated
    )


def pack_carried_columns(docs: DataFrame, excluded_column: str) -> Column:
    """Pack all columns except one into the ``carried`` struct to avoid name collisions with operator columns."""
    return struct(*(quoted(name) for name in docs.drop(excluded_column).columns)).alias(
        "carried"
    )


def unpack_carried_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the ``docs`` columns from ``carried`` and append the new ones. Result columns win name conflicts."""
    computed_cols = {name.lower(): name for name in result.columns if name != "carried"}
    original_cols = [
        computed_cols.pop(name.lower(), None) or col("carried")[name].alias(name)
        for name in docs.columns
    ]
    return result.select(*original_cols, *computed_cols.values())


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns from a DDL string appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def required_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


def hash_partition_id(num_partitions: int | Column, *columns: Column | str) -> Column:
    """Hash the columns to an id below ``num_partitions``. Deterministic, so task retries partition rows identically."""
    return pmod(xxhash64(*columns), lit(num_partitions))
