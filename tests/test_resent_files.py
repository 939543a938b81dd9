"""Tests that input with mostly duplicate keys, such as resent files, is sorted in partitions of bounded size."""

import pytest
from pyspark.sql.functions import spark_partition_id

from lakestar.catalog import JOBS
from lakestar.definitions import has_sql_definition
from lakestar.operators import dedup
from lakestar.plans import silver
from lakestar.specs import TRIP_KEY
from tests.compare import as_arrow, assert_same_rows, expected_sql_table
from tests.rows import (
    DAY,
    NOON,
    with_file_month,
    reversal,
    trip,
    values,
    write_rows,
    zone,
)
from tests.writes import count_shuffled_rows

MAX_ROWS_PER_PARTITION = 200

CLEANING_JOBS = [
    "fare_total_mismatches",
    "layer_format_refresh",
    "fact_location_repair",
    "charge_breakdown",
    "daily_payment_mix",
    "dim_date",
    "fare_regression",
    "revenue_rollup",
    "unmatched_locations",
    "zone_month_over_month",
    "zone_profile_clusters",
]


def get_max_partition_rows(df):
    return max(values(df.groupBy(spark_partition_id()).count(), "count"))


@pytest.fixture
def small_tasks(monkeypatch):
    """Treat every input as large and limit each task to sorting ``MAX_ROWS_PER_PARTITION`` rows."""
    monkeypatch.setattr(dedup, "FEW_ROWS", 0)
    monkeypatch.setattr(dedup, "HASHES_PER_TASK", MAX_ROWS_PER_PARTITION // 2)
    monkeypatch.setattr(dedup, "MOST_SORTED_ROWS", MAX_ROWS_PER_PARTITION)


@pytest.fixture
def sorted_trips(monkeypatch, small_tasks):
    """Record the row count of the largest input partition each time trips are deduplicated."""
    max_partition_sizes = []

    def keep_least_spy(df, key):
        if key == TRIP_KEY:
            max_partition_sizes.append(get_max_partition_rows(df))
        return dedup.keep_least(df, key)

    monkeypatch.setattr(silver, "keep_least", keep_least_spy)
    return max_partition_sizes


@pytest.fixture(scope="module")
def resent_city(tmp_path_factory):
    """Create a synthetic dataset whose single trip file has every row twice. Each location has its own pickup hour."""
    folder = tmp_path_factory.mktemp("resent_city")
    trips = [
        trip(
            n % 2 * 30 * DAY + n % 5 * 3_600 + n,
            seconds=300 + n % 11 * 60,
            pulocationid=n % 5 + 1,
            trip_distance=1.0 + n % 7,
            fare_amount=5.0 + n % 13,
        )
        for n in range(600)
    ]
    zones = [zone(location_id) for location_id in (1, 2, 3, 4)]
    releases = [
        {**row, "release_date": NOON.date().replace(day=day)}
        for day in (2, 4)
        for row in zones[:day]
    ]
    write_rows(
        folder / "raw_trips.parquet",
        with_file_month([*trips, *map(reversal, trips[:5])] * 2),
    )
    write_rows(folder / "raw_zones.parquet", zones)
    write_rows(folder / "zone_releases.parquet", releases)
    return str(folder)


def test_duplicate_heavy_split_is_repartitioned(spark, small_tasks):
    df = spark.range(2_000, numPartitions=4).selectExpr(
        "if(id < 500, nullif(id % 250, 7), id) AS key", "id"
    )
    unique_df, candidates_df = dedup.split_duplicate_candidates(df, ["key"], 2_000)
    assert get_max_partition_rows(candidates_df) <= MAX_ROWS_PER_PARTITION
    assert values(unique_df.union(dedup.keep_least(candidates_df, ["key"])), "id") == [
        *range(250),
        *range(500, 2_000),
    ]


def test_repartitioning_avoids_hot_key_skew(spark, small_tasks):
    df = spark.range(6_000, numPartitions=24).selectExpr(
        "if(id % 10 = 0, -1, id % 3000) AS key", "id"
    )
    _, candidates_df = dedup.split_duplicate_candidates(df, ["key"], 12_000)
    assert get_max_partition_rows(candidates_df) <= MAX_ROWS_PER_PARTITION
    assert_same_rows(candidates_df, df)


def test_duplicates_within_partition_limit_are_not_shuffled(spark, small_tasks):
    df = spark.range(2_000, numPartitions=4).selectExpr(
        "if(id % 5 = 0, id % 1000, id) AS key", "id AS amount"
    )
    _, candidates_df = dedup.split_duplicate_candidates(df, ["key"], 2_000)
    assert candidates_df.count() >= 400
    assert count_shuffled_rows(candidates_df, "amount") == 0


@pytest.mark.parametrize("name", CLEANING_JOBS)
def test_job_sorts_resent_trips_in_bounded_partitions(
    spark, monkeypatch, resent_city, sorted_trips, name
):
    actual = as_arrow(JOBS[name](spark, resent_city))
    assert max(sorted_trips) <= MAX_ROWS_PER_PARTITION
    assert actual.num_rows > 0
    if has_sql_definition(name):
        assert_same_rows(actual, expected_sql_table(resent_city, name))
    else:
        monkeypatch.undo()
        assert_same_rows(actual, JOBS[name](spark, resent_city))
