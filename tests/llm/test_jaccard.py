import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from lakestar.llm import fingerprints, jaccard
from lakestar.llm.jaccard import count_links, similar_groups, find_similar_pairs
from lakestar.llm.queries import jaccard_groups
from tests.compare import assert_same_rows, expected_sql_table
from tests.llm.samples import make_documents_df, collect_by_id, generate_corpus


def shingle_sets(texts, width):
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    return {
        doc_id: frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        )
        for doc_id, words in words_by_id.items()
    }


def links_by_brute_force(shingles, threshold):
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    similarity = {
        (a, b): Fraction(n, len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    return {
        pair: float(value)
        for pair, value in similarity.items()
        if value >= Fraction(str(threshold))
    }


def groups_by_brute_force(texts, width, threshold):
    shingles = shingle_sets(texts, width)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in links_by_brute_force(shingles, threshold):
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (doc_id, len(shingles[doc_id]), min(group))
        for doc_id, group in groups.items()
    }


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(fingerprints, "KEYS_PER_BUCKET", 1_000)
    monkeypatch.setattr(jaccard, "SLICE_ROWS", 3)


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5)])
def test_groups_match_brute_force(spark, small_parts, width, threshold):
    texts = generate_corpus(width, documents=250)
    result = collect_by_id(
        similar_groups(make_documents_df(spark, texts), width, threshold)
    )
    assert result == groups_by_brute_force(texts, width, threshold)


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (1, 0.3)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, small_parts, width, threshold
):
    texts = generate_corpus(7, documents=200)
    shingles = shingle_sets(texts, width)
    representatives = {
        doc_id: min(i for i in shingles if shingles[i] == s) if s else doc_id
        for doc_id, s in shingles.items()
    }
    members, pairs = join = find_similar_pairs(
        make_documents_df(spark, texts), width, threshold
    )
    assert {
        doc_id: row.representative for doc_id, row in collect_by_id(members).items()
    } == representatives
    expected = links_by_brute_force(
        {doc_id: shingles[doc_id] for doc_id in representatives.values()}, threshold
    )
    assert sorted(pairs.collect()) == sorted(
        (*pair, value) for pair, value in expected.items()
    )
    degrees = Counter(
        doc_id for pair in links_by_brute_force(shingles, threshold) for doc_id in pair
    )
    assert {
        doc_id: row.n_links for doc_id, row in collect_by_id(count_links(join)).items()
    } == {i: degrees[i] for i in shingles}


def test_finds_links_between_non_hub_documents(spark, small_parts):
    rng = random.Random(1)
    texts = dict(
        enumerate(" ".join(rng.sample("abcdefghijklmnopqrst", 9)) for _ in range(400))
    )
    expected = groups_by_brute_force(texts, 1, 0.8)
    assert (
        20
        < sum(doc_id != component for doc_id, _, component in expected.values())
        < 200
    )
    assert (
        collect_by_id(similar_groups(make_documents_df(spark, texts), 1, 0.8))
        == expected
    )


def test_query_matches_sql_definition_and_brute_force(spark, city, stored_texts):
    groups = jaccard_groups(spark, city)
    assert_same_rows(groups, expected_sql_table(city, "jaccard_groups"))
    assert collect_by_id(groups) == groups_by_brute_force(stored_texts, 4, 0.85)
