import math
import random

import pyarrow.parquet as pq
import pytest

from lakestar.llm import search
from lakestar.llm.queries import nearest_vectors
from lakestar.llm.search import quantize, top_k
from tests.compare import assert_same_rows, expected_sql_table

SCHEMA = "vec_id long, embedding array<float>"


def hits_by_brute_force(rows, is_query, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in embedding]
        for vec_id, embedding in rows
        if embedding is not None
        and all(x is not None and math.isfinite(x) for x in embedding)
    }
    hits = []
    for query_id in filter(is_query, vectors):
        costs = [
            (-sum(a * b for a, b in zip(vectors[query_id], vec)), i)
            for i, vec in vectors.items()
            if i != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(sorted(costs)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    ("k", "block_rows"), [(5, 7), (500, 40), (1, 10_000), (4, 10_000)]
)
def test_tiled_top_k_matches_brute_force(spark, monkeypatch, k, block_rows):
    monkeypatch.setattr(search, "TILE_ROWS", 4)
    monkeypatch.setattr(search, "TILE_COLUMNS", 3)
    rng = random.Random(k)
    vectors = [rng.choices([-0.5, -1 / 4096, 0.0, 0.5], k=3) for _ in range(150)]
    vectors += [None, [], [0.5], [0.5] * 5, [0.5, None], [math.nan], [-math.inf]]
    vectors += [[2.0**20, 1 / 1024], [2.0**20, 3 / 1024]]
    rows = list(enumerate(vectors, -20))
    quantized_df = quantize(spark.createDataFrame(rows, SCHEMA))
    result_df = top_k(
        quantized_df.filter("vec_id % 10 = 0 OR vec_id >= 130"),
        quantized_df,
        k,
        block_rows,
    )
    assert sorted(result_df.collect()) == hits_by_brute_force(
        rows, lambda vec_id: vec_id % 10 == 0 or vec_id >= 130, k
    )


def test_top_k_deduplicates_ids_and_saturates_scores_on_overflow(spark):
    rows = [
        (0, [1e30]),
        (1, [1.0]),
        (1, [1.0]),
        (1, [-1.0]),
        (2, [-1e30]),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clashing' AS vector")
    )
    assert top_k(vectors_df.filter("vec_id = 0"), vectors_df).collect() == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, 1 - 2**63),
    ]


def test_top_k_is_empty_without_queries_or_other_candidates(spark):
    single_df = quantize(spark.createDataFrame([(0, [1.0])], SCHEMA))
    for queries_df, candidates_df in (
        (single_df, single_df),
        (single_df.limit(0), single_df),
        (single_df, single_df.limit(0)),
    ):
        assert top_k(queries_df, candidates_df).collect() == []


def test_nearest_vectors_matches_sql_and_brute_force(spark, city):
    table = pq.read_table(f"{city}/embeddings.parquet")
    rows = zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())
    result_df = nearest_vectors(spark, city)
    assert_same_rows(result_df, expected_sql_table(city, "nearest_vectors"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result_df.collect()) == hits_by_brute_force(
        rows, lambda vec_id: vec_id % 100 == 0, 10
    )
