import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakestar.llm.byte_pairs import decode_ids, encode_texts
from lakestar.llm.queries import bpe_round_trip
from lakestar.llm.tokenizing import decode, encode, load_vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, collect_by_id

EDGE_CASE_FRAGMENTS = [
    *"'stremvld S1!\n\t\x1c\x85\xa0　é²😀́",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_encoding_matches_tokenizers_library(vocabulary, tokenizer, texts):
    ids = encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decode_ids(ids, vocabulary).to_pylist() == texts


def test_bpe_merges_match_tokenizers_library_across_word_lengths(vocabulary, tokenizer):
    rng = random.Random(3)
    sizes = [*range(1, 130), 20_000]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("a", "the", "=-", "01", "é日")
        for size in sizes
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encode_texts(pa.array(texts), vocabulary).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decoding_matches_tokenizers_library(vocabulary, tokenizer, ids):
    decoded = decode_ids(pa.array([ids], pa.list_(pa.int32())), vocabulary)
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_edge_case_texts_round_trip(spark, vocabulary):
    result = collect_by_id(
        decode(
            encode(make_documents_df(spark, EDGE_CASE_TEXTS), vocabulary), vocabulary
        )
    )
    assert [result[doc_id].text for doc_id in range(len(EDGE_CASE_TEXTS))] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = spark.createDataFrame(
        [(None,), ([None, -1, 0, 99_999],)], "ids array<int>"
    )
    assert decode(encoded_df, vocabulary).collect() == [("",), ("!",)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_bpe_round_trip_digests_match_tokenizers_library(
    spark, city, stored_texts, tokenizer
):
    result = collect_by_id(bpe_round_trip(spark, city))
    for doc_id, text in stored_texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        assert result[doc_id] == (doc_id, len(ids), *digests)
