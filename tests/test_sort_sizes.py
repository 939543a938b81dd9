"""Tests that deduplication sorts stay within the per-task row limit, even with few shuffle partitions."""

from functools import partial

import pytest
from pyspark.sql.functions import count, lit

from lakestar.catalog import JOBS
from lakestar.definitions import has_sql_definition
from lakestar.operators import dedup
from lakestar.plans.silver import clean_trips
from tests.compare import as_arrow, assert_same_rows, expected_sql_table
from tests.rows import (
    DAY,
    NAN,
    NOON,
    make_df,
    with_file_month,
    reversal,
    silver,
    trip,
    values,
    write_rows,
    zone,
)

MAX_ROWS_PER_TASK = 200

CLEANING_JOBS = [
    "charge_breakdown",
    "daily_payment_mix",
    "dim_date",
    "fare_regression",
    "revenue_rollup",
    "unmatched_locations",
    "zone_month_over_month",
    "zone_profile_clusters",
    "layer_format_refresh",
    "fact_location_repair",
]


def get_max_sort_rows_per_task(df):
    """Execute ``df`` and return the largest per-task row count across all Sort nodes in its plan."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    nodes, sizes = [plan], [0]
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "Sort":
            sizes.extend(
                len(rows) for rows in node.execute().toJavaRDD().glom().collect()
            )
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
    return max(sizes)


@pytest.fixture
def small_tasks(monkeypatch, configure):
    """Use two shuffle partitions and treat inputs with more than ``MAX_ROWS_PER_TASK`` rows as large."""
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(dedup, "FEW_ROWS", MAX_ROWS_PER_TASK)
    monkeypatch.setattr(dedup, "MOST_SORTED_ROWS", MAX_ROWS_PER_TASK)


@pytest.mark.parametrize(
    ("key", "splits"),
    [
        ("id % 1000", 1),
        ("id % 1000", 20),
        ("if(id < 1500, NULL, id % 400)", 1),
        ("id % 2", 1),
    ],
    ids=["a crowded split", "many light splits", "a hot null key", "only hot keys"],
)
def test_deduplication_uses_bounded_sorts(spark, small_tasks, key, splits):
    df = spark.range(2_000, numPartitions=splits).selectExpr(
        f"{key} AS key", "-id AS amount"
    )
    deduplicate = partial(
        dedup.keep_least, key=["key"], measures=[count("*").alias("copies")]
    )
    unique_df, deduplicated_df = dedup.split_duplicate_candidates(
        df, ["key"], 2_000, deduplicate
    )
    assert 0 < get_max_sort_rows_per_task(deduplicated_df) <= MAX_ROWS_PER_TASK
    assert_same_rows(
        unique_df.withColumn("copies", lit(1)).unionByName(deduplicated_df),
        deduplicate(df),
    )


@pytest.mark.parametrize(
    ("files", "resends"), [(2, 0), (1, 1_000)], ids=["a resent file", "a stuck meter"]
)
def test_cleaning_duplicate_trips_uses_bounded_sorts(
    spark, monkeypatch, small_tasks, files, resends
):
    variants = [
        trip(1, extra=None),
        trip(2, fare_amount=NAN),
        reversal(trip(3)),
        trip(4, vendorid=None),
    ]
    rows = [*map(trip, range(600)), *variants] * files + [
        trip(5, tip_amount=-float(n)) for n in range(resends)
    ]
    cleaned_df = clean_trips(make_df(spark, rows).repartition(1))
    assert 0 < get_max_sort_rows_per_task(cleaned_df) <= MAX_ROWS_PER_TASK
    monkeypatch.undo()
    assert_same_rows(cleaned_df, silver(spark, rows))


def test_reading_rows_patched_twice_uses_bounded_sorts(
    spark, lake, small_tasks, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    table = lake.table("amounts", key=["id"])
    ids_df = spark.range(1_000, numPartitions=10)
    table.overwrite(ids_df.selectExpr("id", "0 AS amount"))
    for amount in (2, 1):
        table.merge(
            ids_df.selectExpr("id", f"{amount} AS amount", "'replace' AS change"),
            may_insert=False,
        )
    assert 0 < get_max_sort_rows_per_task(table.read()) <= MAX_ROWS_PER_TASK
    assert values(table.read(), "id", "amount") == [
        (row_id, 1) for row_id in range(1_000)
    ]


@pytest.fixture(scope="module")
def stuck_city(tmp_path_factory):
    """Create a synthetic dataset in which one trip is resent 1,000 times. Each location has its own pickup hour."""
    folder = tmp_path_factory.mktemp("stuck_city")
    trips = [
        trip(
            n % 2 * 30 * DAY + n % 5 * 3_600 + n,
            seconds=300 + n % 11 * 60,
            pulocationid=n % 5 + 1,
            trip_distance=1.0 + n % 7,
            fare_amount=5.0 + n % 13,
        )
        for n in range(150)
    ]
    duplicates = [
        {**trips[9], "fare_amount": 3.0 if n == 777 else 4.0} for n in range(1_000)
    ]
    zones = [zone(location_id) for location_id in (1, 2, 3, 4)]
    releases = [
        {**row, "release_date": NOON.date().replace(day=day)}
        for day in (2, 4)
        for row in zones[:day]
    ]
    write_rows(
        folder / "raw_trips.parquet",
        with_file_month([*trips, *map(reversal, trips[:5]), *duplicates]),
    )
    write_rows(folder / "raw_zones.parquet", zones)
    write_rows(folder / "zone_releases.parquet", releases)
    return str(folder)


@pytest.mark.parametrize("name", CLEANING_JOBS)
def test_job_uses_bounded_sorts_for_hot_trip_key(
    spark, monkeypatch, small_tasks, stuck_city, name
):
    max_sort_sizes = []

    def keep_least_spy(df, key):
        max_sort_sizes.append(get_max_sort_rows_per_task(dedup.keep_least(df, key)))
        return dedup.keep_least(df, key)

    monkeypatch.setattr("lakestar.plans.silver.keep_least", keep_least_spy)
    actual = as_arrow(JOBS[name](spark, stuck_city))
    assert 0 < max(max_sort_sizes) <= MAX_ROWS_PER_TASK
    assert actual.num_rows > 0
    monkeypatch.undo()
    expected = (
        expected_sql_table(stuck_city, name)
        if has_sql_definition(name)
        else JOBS[name](spark, stuck_city)
    )
    assert_same_rows(actual, expected)
