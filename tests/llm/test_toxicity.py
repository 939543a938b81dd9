import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from lakestar.llm.queries import HOLDOUT_PREDICATE, toxicity_model, toxicity_scores
from lakestar.llm.segments import (
    LABEL_NOISE_RATE,
    combine_evidence,
    fit_logistic_curve,
    logistic,
    find_maximal_segments,
)
from lakestar.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, collect_by_id

# Nonsense words used as synthetic placeholders for insults.
INSULTS = ["grobnak", "snivvet", "blurgh"]


def segments_by_brute_force(scores, offset=0):
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (max_score := sum(scores[start:stop])) <= 0:
        return []
    left_segments = segments_by_brute_force(scores[:start], offset)
    right_segments = segments_by_brute_force(scores[stop:], offset + stop)
    return [*left_segments, (offset + start, offset + stop, max_score), *right_segments]


def generate_non_toxic_words(rng, count):
    return [f"w{rng.randrange(400)}" for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    toxic_terms = [
        [*rng.sample(INSULTS, 2), f"zarkling{i}"] if i % 5 == 0 else []
        for i in range(600)
    ]
    docs_df = make_documents_df(
        spark,
        [
            " ".join(
                generate_non_toxic_words(rng, 30)
                + terms
                + generate_non_toxic_words(rng, 30)
            )
            for terms in toxic_terms
        ],
    )
    return fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    )


@given(st.lists(st.integers(-6, 5), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == segments_by_brute_force(
        scores
    )


def test_combine_evidence_accumulates_moderate_segments_and_ignores_weak_ones():
    assert (
        combine_evidence(np.array([4.0, 4.0]))
        > combine_evidence(np.array([4.0]))
        > combine_evidence(np.array([]))
        == 0
    )
    assert combine_evidence(np.array([4.0, -2.0, 0.5])) == combine_evidence(
        np.array([4.0])
    )


def test_logistic_fit_recovers_coefficients_from_large_sample():
    levels, totals = np.arange(20.0), np.full(20, 1e6)
    probabilities = logistic(0.4 * levels - 3)
    positive_counts = totals * (
        probabilities * (1 - LABEL_NOISE_RATE) + (1 - probabilities) * LABEL_NOISE_RATE
    )
    assert fit_logistic_curve(levels, positive_counts, totals) == pytest.approx(
        (-3, 0.4), abs=1e-3
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(5)
    clean_text = " ".join(generate_non_toxic_words(rng, 20_000))
    texts = [
        clean_text,
        f"{clean_text} “Grobnak”, w1 SNIVVET! {clean_text} blurgh—zarklingnew",
    ]
    result = collect_by_id(score_toxicity(make_documents_df(spark, texts), model))
    assert result[0].score < 0.1 and result[0].passages == []
    assert result[1].score > 0.7
    assert [passage[:2] for passage in result[1].passages] == [
        (20_000, 20_003),
        (40_003, 40_005),
    ]


def test_edge_case_texts_get_baseline_score(spark, model):
    rows = score_toxicity(make_documents_df(spark, EDGE_CASE_TEXTS), model).collect()
    assert [row.text for row in rows] == EDGE_CASE_TEXTS
    assert len({row.score for row in rows}) == 1 and 0 < rows[0].score < 0.1


@pytest.mark.parametrize("label", ["0", "1", "NULL"])
def test_single_class_training_data_produces_empty_lexicon(spark, label):
    docs_df = make_documents_df(
        spark, [f"grobnak w{i}" for i in range(50)] + EDGE_CASE_TEXTS
    )
    assert (
        len(
            fit_toxicity(
                docs_df, docs_df.selectExpr("doc_id", f"int({label}) AS toxic")
            ).lexicon.terms
        )
        == 0
    )


def test_holdout_recall_and_false_positive_rate_meet_thresholds(spark, city):
    large_data_dir = city.replace("sf0.01", "sf0.1")
    scores_df = toxicity_scores(spark, large_data_dir).where("held_out")
    predictions = scores_df.join(
        spark.read.parquet(f"{large_data_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert predictions.query("toxic == 0").predicted.mean() <= 0.005
    # Some low-quality documents are labelled toxic even though their text no longer contains an insult.
    assert predictions.query("toxic == 1 and quality == 1").predicted.mean() >= 0.97
    assert predictions.query("toxic == 1").predicted.mean() >= 0.9


def test_holdout_labels_do_not_leak_into_model(spark, city, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{city}/documents.parquet")
    labels_df = spark.read.parquet(f"{city}/labels.parquet")
    labels_df.withColumn(
        "toxic", expr(f"if({HOLDOUT_PREDICATE}, 1 - toxic, toxic)")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert toxicity_model(spark, str(tmp_path)) == toxicity_model(spark, city)
