import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakestar.llm.license_rules import RULES, Rule
from lakestar.llm.licenses import BASE_PHRASES, scan_licenses
from lakestar.llm.queries import license_scan
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, collect_by_id
from tests.writes import physical_plan

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "See https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
    "CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
    "This work is licensed under a Creative Commons Attribution 4.0 License": "cc-by",
    "GNU Lesser General Public Licence v2.1 or the new BSD license": "bsd-3,lgpl-2.1",
    "Released\nUNDER the MIT-License. All rights reserved.": "mit,rights-reserved",
    "Tous droits réservés.": "rights-reserved",
    "Kaffee mit Milch; submit license plates; the Apache helicopter": "",
    "under the MİT license": "",
}


def supersedes(outer, inner):
    return (
        outer[0] <= inner[0]
        and inner[1] <= outer[1]
        and (inner[:2] != outer[:2] or outer[2] > inner[2])
    )


def scan_by_brute_force(text, rules=RULES):
    """Apply every rule without keyword prefiltering and resolve overlapping matches by pairwise comparison."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    normalized = f" {' '.join(words)} "
    base_matches = [
        (normalized.count(" ", 0, match.start()), label)
        for phrase, label in BASE_PHRASES.items()
        for match in re.finditer(f"(?= {phrase} )", normalized)
    ]
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            (rule.priority, -index),
            rule,
        )
        for index, rule in enumerate(rules)
        for match in re.finditer(f" ({rule.pattern})(?= )", normalized)
    ]
    outermost = [a for a in matches if not any(supersedes(b, a) for b in matches)]
    resolved = [
        a
        for a in outermost
        if not any(
            a[0] < b[1] and b[0] < a[1] and b[3].priority > a[3].priority
            for b in outermost
        )
    ]
    detections = sorted(
        (start, stop, rule.label, rule.confidence) for start, stop, _, rule in resolved
    )
    starts = [start for start, _ in base_matches]
    base_labels = {label for _, label in base_matches}
    labels = [
        ",".join(sorted(label_set))
        for label_set in (base_labels, base_labels | {d[2] for d in detections})
    ]
    score = max((d[3] for d in detections), default=0.0)
    return (
        len(words),
        len(base_matches),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
        score,
        detections,
    )


@pytest.fixture(scope="module")
def examples():
    """Generate (rule, text) pairs from each rule's regex."""
    samples = []

    @settings(
        max_examples=8,
        derandomize=True,
        deadline=None,
        database=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(data=st.data())
    def draw_samples(rule, data):
        alphabet = "".join({*rule.pattern, *"0123456789"} - set("()[]{}?!+|^,-"))
        samples.append(
            (
                rule,
                data.draw(
                    st.from_regex(rule.pattern, fullmatch=True, alphabet=alphabet)
                ),
            )
        )

    for rule in RULES:
        draw_samples(rule)
    return samples


def test_every_rule_match_contains_its_keyword(examples):
    assert len({rule for rule, _ in examples}) == len(RULES) > 200
    assert [
        (rule, text) for rule, text in examples if rule.keyword not in text.split(" ")
    ] == []


def test_assigns_expected_labels_to_notices(spark):
    result = collect_by_id(scan_licenses(make_documents_df(spark, list(NOTICES))))
    assert {
        text: result[doc_id].labels for doc_id, text in enumerate(NOTICES)
    } == NOTICES


def test_scan_matches_brute_force(spark, examples):
    rng = random.Random(6)
    snippets = [*NOTICES, *BASE_PHRASES, *(text for _, text in examples)]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by nc " * 50,
        *snippets,
        *(" ".join(rng.choices(snippets, k=6)) for _ in range(200)),
    ]
    result = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert [result[doc_id][1:] for doc_id in range(len(texts))] == list(
        map(scan_by_brute_force, texts)
    )


def test_resolves_overlaps_by_containment_then_priority_then_rule_order(spark):
    rules = [
        Rule("first", "b", "a b", 1, 0.1),
        Rule("second", "b", "a b", 1, 0.2),
        Rule("strong", "b", "b c", 2, 0.3),
    ]
    rules.append(Rule("long", "b", "b c d", 0, 0.4))
    result = collect_by_id(
        scan_licenses(
            make_documents_df(spark, ["a b", "a b c", "b c d", "a b x b c"]), rules
        )
    )
    assert [result[doc_id].labels for doc_id in range(4)] == [
        "first",
        "strong",
        "long",
        "first,strong",
    ]


def test_query_matches_brute_force_without_python_udfs(spark, city, stored_texts):
    result_df = license_scan(spark, city)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))
    assert collect_by_id(result_df) == {
        doc_id: (doc_id, *scan_by_brute_force(text)[:-1])
        for doc_id, text in stored_texts.items()
    }
