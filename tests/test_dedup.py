from random import Random

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from lakestar.operators.dedup import (
    keep_latest,
    keep_least,
    mark_least,
    find_duplicate_candidates,
)
from tests.compare import assert_same_rows
from tests.rows import INFINITY, NAN, values
from tests.writes import frames_written

SCHEMA = "key int, amount double, label string"


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    keys = [None, *range(60)]
    amounts = [None, NAN, INFINITY, -1.0, 2.0]
    labels = [None, "", "Z", "a", "\U0001f695", "￮"]
    return [
        (rng.choice(keys), rng.choice(amounts), rng.choice(labels)) for _ in range(200)
    ]


def rank(row):
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]


@pytest.mark.parametrize("partitions", [1, 17])
def test_keeps_minimum_row_per_key_regardless_of_partitioning(spark, rows, partitions):
    min_rows = [
        min((row for row in rows if row[0] == key), key=rank)
        for key in {row[0] for row in rows}
    ]
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    expected_df = spark.createDataFrame(min_rows, SCHEMA)
    assert_same_rows(keep_least(df, ["key"]), expected_df)
    marked_df = mark_least(df, ["key"], "is_least")
    assert_same_rows(marked_df.filter("is_least").drop("is_least"), expected_df)
    assert marked_df.filter("NOT is_least").count() == len(rows) - len(min_rows)


def test_hot_key_duplicates_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "-id AS amount"
    )
    with frames_written() as written_dfs:
        assert values(
            mark_least(df, ["key"], "is_least").filter("is_least AND key = 0"), "amount"
        ) == [-29_997]
    assert (
        max(values(written_dfs[-1].groupBy(spark_partition_id()).count(), "count"))
        < 4_000
    )


def test_explicit_ordering_takes_precedence_over_column_order(spark):
    df = spark.createDataFrame([(1, -1.0, "b"), (1, 5.0, "a"), (1, 3.0, "c")], SCHEMA)
    assert values(keep_least(df, ["key"], order_by=[-col("amount")]), "amount") == [5.0]
    assert values(keep_latest(df, ["key"], version=["label"]), "amount") == [3.0]


def test_measures_aggregate_all_rows_per_key(spark):
    df = spark.createDataFrame([(1, 2.0, "a"), (1, 2.0, "a"), (2, 1.0, "a")], SCHEMA)
    assert values(
        keep_least(df, ["key"], measures=[count("*").alias("rows")]), "key", "rows"
    ) == [(1, 2), (2, 1)]
    assert values(find_duplicate_candidates(df, ["key"]), "key") == [1, 1]
