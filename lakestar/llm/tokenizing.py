"""Encode and decode text with byte-level BPE, matching the output of the ``tokenizers`` library.

Each transformation is a single pass with no shuffle and produces one output row per input row, regardless of its id.
Other columns are preserved unless their names conflict with an output column.
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from lakestar.llm.blocks import iter_text_blocks
from lakestar.llm.byte_pairs import (
    Vocabulary,
    decode_ids,
    encode_texts,
    parse_vocabulary,
)
from lakestar.llm.corpus import (
    pack_carried_columns,
    extend_schema,
    unpack_carried_columns,
)

# BPE merges run once per distinct word in a block, so larger blocks reduce repeated work.
ENCODING_BLOCK_BYTES = 4 * 1024 * 1024

DECODING_BLOCK_ROWS = 512


def load_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    """Read a tokenizer file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. Executors do not need the file."""
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return parse_vocabulary(path.read_text(encoding="utf-8"))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with its token ``ids``. Null or empty text yields no tokens. No special tokens are added."""

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, ENCODING_BLOCK_BYTES):
            yield pa.record_batch(
                {
                    "carried": block["carried"],
                    "ids": encode_texts(block["text"], vocabulary),
                }
            )

    packed_df = docs.select(pack_carried_columns(docs, "text"), "text")
    encoded_df = packed_df.mapInArrow(
        encode_blocks, extend_schema(packed_df.select("carried"), "ids array<int>")
    )
    return unpack_carried_columns(encoded_df, docs.drop("text"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DECODING_BLOCK_ROWS):
                block = batch.slice(start, DECODING_BLOCK_ROWS)
                yield pa.record_batch(
                    {
                        "carried": block["carried"],
                        "text": decode_ids(block["ids"], vocabulary),
                    }
                )

    packed_df = encoded_df.select(pack_carried_columns(encoded_df, "ids"), "ids")
    decoded_df = packed_df.mapInArrow(
        decode_blocks, extend_schema(packed_df.select("carried"), "text string")
    )
    return unpack_carried_columns(decoded_df, encoded_df.drop("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding ``ids`` and replacing ``text`` with the decoded text."""

    def round_trip_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, ENCODING_BLOCK_BYTES):
            ids = encode_texts(block["text"], vocabulary)
            yield pa.record_batch(
                {
                    "carried": block["carried"],
                    "ids": ids,
                    "text": decode_ids(ids, vocabulary),
                }
            )

    packed_df = docs.select(pack_carried_columns(docs, "text"), "text")
    decoded_df = packed_df.mapInArrow(
        round_trip_blocks,
        extend_schema(packed_df.select("carried"), "ids array<int>, text string"),
    )
    return unpack_carried_columns(decoded_df, docs)
