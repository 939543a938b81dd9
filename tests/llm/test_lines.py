import random

import pytest

from lakestar.llm import fingerprints, lines
from lakestar.llm.lines import remove_repeated_lines
from lakestar.llm.queries import line_dedup
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_id,
    split_words,
)


def within_edit_distance(max_edits, left, right):
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    prefix_len = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if prefix_len is None:
        return True
    return any(
        within_edit_distance(
            max_edits - 1, left[prefix_len + a :], right[prefix_len + b :]
        )
        for a, b in ((0, 1), (1, 0), (1, 1))
    )


def removed_by_brute_force(texts, max_edits):
    seen_by_length = {}
    removed = {doc_id: [] for doc_id in texts}
    for doc_id in sorted(texts):
        for line_number, line in enumerate((texts[doc_id] or "").split("\n")):
            if split_words(line):
                lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
                if any(
                    within_edit_distance(max_edits, line, seen)
                    for length in lengths
                    for seen in seen_by_length.get(length, ())
                ):
                    removed[doc_id].append(line_number)
                seen_by_length.setdefault(len(line), set()).add(line)
    return removed


def generate_lines_with_typos(seed):
    """Generate documents of synthetic lines, most within a small edit distance of another line."""
    rng, generated = random.Random(seed), ["ab"]
    while len(generated) < 600:
        chars = list(
            rng.choice(generated)
            if rng.random() < 0.8
            else rng.choices("abé😀 ", k=rng.randint(1, 25))
        )
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choices(
                "abé😀 ", k=rng.randint(0, 1)
            )
        generated.append("".join(chars))
    rng.shuffle(generated)
    return [
        "\n".join(generated[start : start + 6]) for start in range(0, len(generated), 6)
    ]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_line_dedup_matches_brute_force(spark, monkeypatch, edits):
    monkeypatch.setattr(fingerprints, "KEYS_PER_BUCKET", 10_000)
    monkeypatch.setattr(lines, "VARIANT_BLOCK_BYTES", 2_000)
    texts = dict(
        enumerate(
            generate_lines_with_typos(edits)
            + [text for text in EDGE_CASE_TEXTS if edits < 2 or len(text or "") < 99]
        )
    )
    result = collect_by_id(
        remove_repeated_lines(make_documents_df(spark, texts), edits)
    )
    for doc_id, removed in removed_by_brute_force(texts, edits).items():
        text = texts[doc_id]
        doc_lines = [] if text is None else text.split("\n")
        expected_text = text and "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed
        )
        assert result[doc_id] == (
            doc_id,
            expected_text,
            len(doc_lines),
            len(removed),
            removed,
        )


def test_removes_near_duplicates_of_already_removed_lines(spark):
    texts = ["page 10\n\nform", "page 11\n\nfrom", "page 21\npage 345"]
    result = collect_by_id(remove_repeated_lines(make_documents_df(spark, texts)))
    assert [result[doc_id].text for doc_id in range(3)] == [
        "page 10\n\nform",
        "\nfrom",
        "page 345",
    ]


def test_query_removed_counts_match_brute_force(spark, city, stored_texts):
    expected = {
        doc_id: len(removed)
        for doc_id, removed in removed_by_brute_force(stored_texts, 1).items()
    }
    assert {
        doc_id: row.n_removed
        for doc_id, row in collect_by_id(line_dedup(spark, city)).items()
    } == expected
