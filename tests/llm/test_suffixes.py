from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakestar.llm import suffixes
from lakestar.llm.blocks import flatten_bytes
from lakestar.llm.burrows_wheeler import merge, transform
from lakestar.llm.queries import suffix_dedup
from lakestar.llm.suffixes import remove_repeated_bytes
from tests.llm.samples import make_documents_df, collect_by_id, generate_corpus


def outcome_by_brute_force(texts, length):
    """Map each document ID to (ID, remaining bytes, original size, removed byte count, removed spans)."""
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hashes = {
        i: [hash(text[pos : pos + length]) for pos in range(len(text) - length + 1)]
        for i, text in data.items()
    }
    counts = Counter(
        window_hash for doc_hashes in hashes.values() for window_hash in doc_hashes
    )
    expected = {}
    for doc_id, text in data.items():
        spans = []
        for start in (
            start
            for start, window_hash in enumerate(hashes[doc_id])
            if counts[window_hash] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + length,
                )
            )
        remaining = bytearray(text)
        for start, stop in reversed(spans):
            del remaining[start:stop]
        expected[doc_id] = (
            doc_id,
            bytes(remaining),
            len(text),
            len(text) - len(remaining),
            spans,
        )
    return expected


def test_bwt_matches_known_example():
    bwt = transform(*flatten_bytes(pa.array(["banana"])))
    assert bwt.whole_rows.tolist() == [4]
    assert bytes(bwt.preceding[[0, 1, 2, 3, 5, 6]]) == b"annbaa"


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes), min_size=1
        ),
        min_size=1,
    ),
    st.integers(1, 23),
)
def test_bwt_merge_sorts_all_suffixes(shards, depth):
    strings = [string for shard in [*shards, shards[0]] for string in shard]
    merged = merge(
        [
            transform(*flatten_bytes(pa.array(shard, pa.binary())))
            for shard in [*shards, shards[0]]
        ],
        depth,
    )
    actual = [
        strings[i][len(strings[i]) - size :][:depth] for i, size in zip(*merged[:2])
    ]
    assert actual == sorted(
        string[pos : pos + depth]
        for string in strings
        for pos in range(len(string) + 1)
    )
    lcp_lengths = [len(commonprefix(pair)) for pair in zip([b"", *actual], actual)]
    assert merged.common_prefix.tolist() == [
        n if n == depth else 2 ** n.bit_length() // 2 for n in lcp_lengths
    ]


@pytest.mark.parametrize(
    ("length", "home_bytes"), [(400, 2**20), (1, 2**20), (37, 3_000), (20, 300)]
)
def test_removal_matches_brute_force_including_partition_overflow(
    spark, monkeypatch, length, home_bytes
):
    monkeypatch.setattr(suffixes, "STRETCH_BYTES", 1_000)
    monkeypatch.setattr(suffixes, "SECTION_BYTES", 256)
    texts = generate_corpus(length, documents=50, longest=150)
    result = collect_by_id(
        remove_repeated_bytes(make_documents_df(spark, texts), length, home_bytes)
    )
    assert result == outcome_by_brute_force(texts, length)


def test_repeats_can_overlap_and_split_utf8_characters_but_not_span_documents(spark):
    texts = ["aaaaa", "bbbb", "cd", "ef", "cdef", "xyzé1", "xyzè2"]
    result = collect_by_id(
        remove_repeated_bytes(make_documents_df(spark, texts), length=4)
    )
    assert [result[doc_id].kept for doc_id in range(7)] == [
        b"",
        b"bbbb",
        b"cd",
        b"ef",
        b"cdef",
        b"\xa91",
        b"\xa82",
    ]


def test_suffix_dedup_digests_match_brute_force(spark, city, stored_texts):
    expected = {
        doc_id: (doc_id, size, n_removed, len(spans), sha256(remaining).hexdigest())
        for doc_id, remaining, size, n_removed, spans in outcome_by_brute_force(
            stored_texts, 400
        ).values()
    }
    assert collect_by_id(suffix_dedup(spark, city)) == expected
