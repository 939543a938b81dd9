import math
import re
from collections import Counter

import pytest

from lakestar.llm.quality import SMOOTHING, score_quality, fit_ngram_weights
from lakestar.llm.queries import quality_verdicts
from tests.llm.samples import (
    make_documents_df,
    collect_by_id,
    generate_corpus,
    split_words,
)
from tests.writes import physical_plan


def base_rules_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_rules_match_brute_force_on_edge_case_texts(spark):
    filler = " ".join(f"w{i}" for i in range(39))
    boundary_texts = {
        1: f"a b c d e {filler} <&> a b c d e",
        2: f"a b c d e {filler} a b c d e",
    }
    texts = (
        generate_corpus(2, documents=20) | boundary_texts | {3: "a " * 6, 4: "a " * 5}
    )
    docs_df = make_documents_df(spark, texts)
    result = collect_by_id(score_quality(docs_df, fit_ngram_weights(docs_df, docs_df)))
    for doc_id, text in texts.items():
        *metrics, failed = base_rules_by_brute_force(text)
        assert result[doc_id] == (doc_id, *metrics, failed, not failed, 0.0)
    assert (result[1].kept, result[2].kept) == (True, False)


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many n-grams, some 32-bit hashes collide.
    long_text = " ".join(f"w{i}" for i in range(300_000))
    texts = [
        "a b x c d a b y c d",
        "a b x c d a b y c d a\tb\vx\fc\r\nd",
        long_text,
        f"{long_text} w7 w8 w9 w10 w11",
    ]
    docs_df = make_documents_df(spark, texts)
    result = collect_by_id(score_quality(docs_df, fit_ngram_weights(docs_df, docs_df)))
    assert [result[doc_id].n_repeat_words for doc_id in range(len(texts))] == [
        0,
        10,
        0,
        10,
    ]


def test_score_is_mean_ngram_log_ratio(spark):
    texts = ["good words and good sense", "good words", "spam spam words"]
    ngrams = [[*text.split(), *zip(text.split(), text.split()[1:])] for text in texts]
    raw = Counter(sum(ngrams, []))
    trusted = Counter(ngrams[0])
    docs_df = make_documents_df(spark, texts)
    result = collect_by_id(
        score_quality(docs_df, fit_ngram_weights(docs_df, docs_df.where("doc_id = 0")))
    )
    for doc_id, doc_ngrams in enumerate(ngrams):
        ratios = [
            (trusted[key] + SMOOTHING)
            / (raw[key] * trusted.total() / raw.total() + SMOOTHING)
            for key in doc_ngrams
        ]
        assert result[doc_id].log_ratio == pytest.approx(
            sum(map(math.log, ratios)) / len(doc_ngrams), abs=1e-6
        )


def test_quality_verdicts_filters_low_quality_documents_without_python_udfs(
    spark, city, stored_texts, stored_labels
):
    verdicts_df = quality_verdicts(spark, city)
    assert not re.search("Python|Pandas|Arrow", physical_plan(verdicts_df))
    result = collect_by_id(verdicts_df)
    expected = {
        doc_id: base_rules_by_brute_force(text) for doc_id, text in stored_texts.items()
    }
    assert {doc_id: row[1:7] for doc_id, row in result.items()} == expected
    base_passed = stored_labels[
        [not result[doc_id].base_failed for doc_id in stored_labels.doc_id]
    ]
    retention_rate = (
        base_passed.doc_id.map(lambda doc_id: result[doc_id].kept)
        .groupby(base_passed.quality)
        .mean()
    )
    assert retention_rate[1] >= 0.99 and retention_rate[0] <= 0.05
