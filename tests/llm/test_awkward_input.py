"""Edge-case tests for every operator and pipeline stage: empty input, null or duplicate IDs, column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from lakestar.llm.jaccard import similar_groups
from lakestar.llm.licenses import scan_licenses
from lakestar.llm.lines import remove_repeated_lines
from lakestar.llm.packing import pack_pieces, tokenize_into_pieces
from lakestar.llm.phrases import remove_repeated_phrases
from lakestar.llm.quality import score_quality, fit_ngram_weights
from lakestar.llm.suffixes import remove_repeated_bytes
from lakestar.llm.tokenizing import load_vocabulary, round_trip
from lakestar.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import make_documents_df

PER_DOCUMENT_OPERATORS = {
    "quality": lambda docs: score_quality(docs, fit_ngram_weights(docs, docs)),
    "jaccard": similar_groups,
    "phrases": remove_repeated_phrases,
    "lines": remove_repeated_lines,
    "suffixes": remove_repeated_bytes,
    "licenses": scan_licenses,
    "packing": lambda docs: pack_pieces(tokenize_into_pieces(docs, load_vocabulary())),
}
PER_ROW_OPERATORS = {
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    ),
    "tokenizing": lambda docs: round_trip(docs, load_vocabulary()),
}
OPERATORS = PER_DOCUMENT_OPERATORS | PER_ROW_OPERATORS

CLASHING_NAMES = [
    "carried",
    "id",
    "shard",
    "count",
    "words",
    "lines",
    "removed",
    "starts",
    "size",
    "a.b",
    "`tick`",
]
RESULT_NAMES = ["score", "ids", "n_removed", "N_Words", "kept"]

SAMPLE_TEXT = " ".join(f"word{i}" for i in range(100))


def run_all(operators, *inputs):
    """Collect each operator's output for each input. Operators run concurrently, as one alone leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda operator: [operator(docs).collect() for docs in inputs],
            operators.values(),
        )
        return dict(zip(operators, results))


def test_preserves_row_count_for_empty_input_and_null_texts(spark):
    results = run_all(
        OPERATORS, make_documents_df(spark, []), make_documents_df(spark, [None, None])
    )
    assert {
        name: list(map(len, rows)) for name, rows in results.items()
    } == dict.fromkeys(OPERATORS, [0, 2])


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, SAMPLE_TEXT),
        (1, SAMPLE_TEXT),
        (2, None),
        (2, SAMPLE_TEXT),
        (2, "less"),
        (None, "no id"),
        (3, "no id"),
    ]
    dirty_df = spark.createDataFrame(rows, "doc_id int, text string")
    clean_df = make_documents_df(spark, {1: SAMPLE_TEXT, 2: SAMPLE_TEXT, 3: "no id"})
    for name, (actual, expected) in run_all(
        PER_DOCUMENT_OPERATORS, dirty_df, clean_df
    ).items():
        assert sorted(actual) == sorted(expected), name
    for name, (result,) in run_all(PER_ROW_OPERATORS, dirty_df).items():
        assert [(row.doc_id, row.text or None) for row in result] == rows, name


def test_extra_columns_are_passed_through_or_dropped_without_affecting_results(spark):
    base_df = make_documents_df(spark, [SAMPLE_TEXT, SAMPLE_TEXT, None])
    wide_df = base_df.select(
        *(lit(name).alias(name) for name in CLASHING_NAMES + RESULT_NAMES), "*"
    )
    for name, results in run_all(OPERATORS, base_df, wide_df).items():
        for expected, actual in zip(
            *(sorted(rows, key=lambda row: row.doc_id) for rows in results), strict=True
        ):
            extra = {
                key: value
                for key, value in actual.asDict().items()
                if key not in expected
            }
            assert actual.asDict() == expected.asDict() | extra, name
            assert list(extra) == list(extra.values()) and (
                not extra or extra.keys() >= set(CLASHING_NAMES)
            ), name


@pytest.mark.parametrize("separator", [" ", ""])
def test_long_texts_are_not_truncated(spark, separator):
    text = separator.join(f"word{i}" for i in range(100_000))
    results = run_all(OPERATORS, make_documents_df(spark, [text, text + " cc by nc"]))
    last_rows = {
        name: max(rows, key=lambda row: row[:2]) for name, (rows,) in results.items()
    }
    assert last_rows["suffixes"].kept == b" cc by nc"
    assert last_rows["phrases"].n_removed == (100_000 if separator else 0)
    assert last_rows["jaccard"].component_id == (0 if separator else 1)
    assert last_rows["licenses"].last_word == last_rows["quality"].n_words - 3
    assert last_rows["tokenizing"].text == last_rows["lines"].text == text + " cc by nc"
    assert (
        last_rows["packing"].start + last_rows["packing"].length
        == len(last_rows["tokenizing"].ids) + 1
    )
