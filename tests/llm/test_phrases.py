from hashlib import sha256

import pytest

from lakestar.llm import fingerprints, phrases
from lakestar.llm.phrases import remove_repeated_phrases
from lakestar.llm.queries import phrase_dedup
from tests.compare import assert_same_rows, expected_sql_table
from tests.llm.samples import (
    make_documents_df,
    collect_by_id,
    to_contiguous_ranges,
    generate_corpus,
    split_words,
)


def removed_by_brute_force(texts, window):
    seen, removed_positions = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions[doc_id] = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        seen.update(ngrams)
    return removed_positions


def remaining_words(text, removed_positions):
    return [
        word
        for position, word in enumerate(split_words(text))
        if position not in removed_positions
    ]


@pytest.mark.parametrize(
    ("window", "fan_out"), [(1, 100), (4, 100), (13, 100), (13, 3)]
)
def test_removal_matches_brute_force_with_multiple_shards_and_automata(
    spark, monkeypatch, window, fan_out
):
    monkeypatch.setattr(fingerprints, "FAN_OUT", fan_out)
    monkeypatch.setattr(fingerprints, "KEYS_PER_BUCKET", 500)
    monkeypatch.setattr(phrases, "AUTOMATON_CHARACTERS", 800)
    monkeypatch.setattr(phrases, "SHARDS_PER_READING", 3)
    texts = generate_corpus(window, longest=200)
    result = collect_by_id(
        remove_repeated_phrases(
            make_documents_df(spark, texts), window, shard_bytes=5_000
        )
    )
    for doc_id, removed_positions in removed_by_brute_force(texts, window).items():
        row = result[doc_id]
        assert (row.n_words, row.n_removed) == (
            len(split_words(texts[doc_id])),
            len(removed_positions),
        )
        assert row.removed_spans == to_contiguous_ranges(removed_positions)
        assert split_words(row.text) == remaining_words(
            texts[doc_id], removed_positions
        )
        assert removed_positions or row.text == texts[doc_id]


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c a b c", "x\ty a\nb c\nz  w", "a b c end", "start a  b c\n"]
    result = collect_by_id(
        remove_repeated_phrases(make_documents_df(spark, texts), window=3)
    )
    assert [result[doc_id].text for doc_id in range(4)] == [
        "a b c a b c",
        "x\ty\nz  w",
        "end",
        "start",
    ]


def test_phrase_dedup_digests_match_sql_and_brute_force(spark, city, stored_texts):
    digests_df = phrase_dedup(spark, city)
    assert_same_rows(digests_df, expected_sql_table(city, "phrase_dedup"))
    result = collect_by_id(digests_df)
    for doc_id, removed_positions in removed_by_brute_force(stored_texts, 13).items():
        digest = sha256(
            " ".join(remaining_words(stored_texts[doc_id], removed_positions)).encode()
        ).hexdigest()
        assert result[doc_id] == (
            doc_id,
            len(split_words(stored_texts[doc_id])),
            len(removed_positions),
            digest,
        )
