import numpy as np
import pyarrow as pa

from lakestar.llm import fingerprints
from lakestar.llm.blocks import hash_words
from lakestar.llm.fingerprints import Occurrences, find_duplicate_keys
from tests.llm.samples import make_documents_df, generate_corpus, split_words


def test_word_hashes_are_consistent_and_collision_free():
    texts = [
        *generate_corpus(1).values(),
        "a a\x00 a\x00\x00 12345678abcdefgh abcdefgh12345678",
    ]
    words = [word for text in texts for word in split_words(text)]
    hashes = hash_words(pa.array(texts)).hashes.tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_hot_key_in_every_document_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "KEYS_PER_BUCKET", 20)

    def emit_constant_key(block):
        ids = block["doc_id"].to_numpy()
        return Occurrences(
            np.full(len(ids), 7, np.uint64), ids, np.zeros(len(ids), np.int32)
        )

    duplicates = find_duplicate_keys(
        make_documents_df(spark, ["x"] * 3_000),
        emit_constant_key,
        3_000,
        block_bytes=50,
    ).toPandas()
    assert set(duplicates.query("earlier_id < doc_id")["doc_id"]) == set(
        range(1, 3_000)
    )
    assert duplicates.groupby("earlier_id").size().max() <= 300
