"""Tests that large tables are cleaned, merged into and read without shuffling rows that have no key conflicts."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from lakestar.operators import dedup, lookup, sieve
from lakestar.operators.audit import drop_audit
from lakestar.plans.corrections import (
    apply_corrections_to_lake,
    get_ledger_table,
    record_corrections,
    refresh_summary,
    build_daily_summary,
)
from lakestar.plans.gold import to_dimension, to_fact
from lakestar.plans.incremental import load_trip_file, roll_back_trip_file
from lakestar.plans.silver import clean_locations
from lakestar.plans.upkeep import compare_facts
from lakestar.session import MAX_PARTITION_BYTES_CONF, splits_of_at_most
from lakestar.sources import tables
from lakestar.sources.files import read_raw
from lakestar.sources.filesystem import Folder
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    NAN,
    correction,
    make_df,
    reversal,
    silver,
    trip,
    values,
    write_rows,
    zone,
)
from tests.writes import frames_written, count_shuffled_rows


@pytest.fixture
def many_keys(monkeypatch, configure):
    """Treat every set of keys as too large to broadcast. The location dimension can still be broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for module in (lookup, sieve):
        monkeypatch.setattr(
            module, "fits_broadcast", lambda df, *_: "location_sk" in df.columns
        )


@pytest.fixture
def kept_steps(monkeypatch):
    """Retain intermediate results so that the written DataFrames can be re-executed."""
    monkeypatch.setattr(Folder, "remove_if_temporary", lambda self: None)


@pytest.fixture
def large_lake(spark, dated_lake, monkeypatch, kept_steps):
    """Return a date-partitioned lake that has a location dimension and treats every file as large."""
    monkeypatch.setattr(dedup, "FEW_ROWS", 0)
    dated_lake.dim_location.overwrite(
        to_dimension(clean_locations(make_df(spark, [zone(1), zone(2)])))
    )
    return dated_lake


def assert_fact_trip_matches(lake, rows):
    assert_same_rows(
        lake.fact_trip.read(),
        to_fact(silver(lake.spark, rows), lake.dim_location.read()),
    )


def count_shuffled_trips(dfs):
    return sum(count_shuffled_rows(df, "tip_amount") for df in dfs)


def test_large_patch_is_merged_on_read_without_shuffling_base_table(
    spark, lake, many_keys
):
    table = lake.table("amounts", key=["id"])
    table.overwrite(spark.range(5_000).selectExpr("id", "id AS amount"))
    changes_df = spark.range(100).selectExpr(
        "id", "-id AS amount", "if(id < 50, 'remove', 'replace') AS change"
    )
    table.merge(changes_df, may_insert=False)
    assert values(table.read(), "amount") == [*range(-99, -49), *range(100, 5_000)]
    assert 100 <= count_shuffled_rows(table.read(), "amount") < 300


@pytest.mark.parametrize("key_count", [0, 40, 2_000])
def test_anti_join_is_correct_with_empty_or_saturated_bloom_filter(
    spark, monkeypatch, many_keys, key_count
):
    monkeypatch.setattr(sieve, "MOST_BLOCKS", 2)
    df = spark.range(3_000).selectExpr("nullif(id % 1500, 7) AS key", "id")
    keys_df = spark.range(key_count).selectExpr("nullif(id % 700, 9) AS key")
    assert_same_rows(
        sieve.anti_join_keys(df, keys_df), df.join(keys_df, "key", "left_anti")
    )


def test_large_correction_batch_refreshes_summary_without_shuffling_all_trips(
    spark, lake, many_keys
):
    rows = [trip(start) for start in range(1_000)]
    corrected_trip = trip(0, total_amount=99.0)
    trips_table = lake.table("trips", partition_by="trip_date")
    summary_table = lake.table("summary")
    trips_table.overwrite(silver(spark, rows))
    summary_table.overwrite(build_daily_summary(trips_table.read()))
    corrections_df = make_df(
        spark, [correction(1, 1, corrected_trip), correction(2, 1, reversal(rows[1]))]
    )
    record_corrections(get_ledger_table(lake), corrections_df, "vendor")
    with frames_written() as written_dfs:
        refresh_summary(summary_table, trips_table, get_ledger_table(lake))
    assert sum(count_shuffled_rows(df, "total_amount") for df in written_dfs) < 50
    assert_same_rows(
        summary_table.read(),
        build_daily_summary(silver(spark, [corrected_trip, *rows[2:]])),
    )


def test_large_backfill_does_not_shuffle_existing_trips(
    spark, lake, many_keys, kept_steps
):
    existing_rows = [trip(start) for start in range(1_000)]
    backfill_rows = [trip(0, fare_amount=1.0), trip(-365 * DAY)]
    load_trip_file(lake, "current", make_df(spark, existing_rows))
    with frames_written() as written_dfs:
        load_trip_file(lake, "old", make_df(spark, backfill_rows))
    assert count_shuffled_trips(written_dfs) < 50
    assert_same_rows(
        drop_audit(lake.silver_trips.read()),
        silver(spark, existing_rows + backfill_rows),
    )


def test_key_counting_for_large_split_is_distributed_across_tasks(spark, monkeypatch):
    hash_dfs, original_fn = [], dedup._repeated_hashes
    monkeypatch.setattr(
        dedup,
        "_repeated_hashes",
        lambda hashes: hash_dfs.append(hashes) or original_fn(hashes),
    )
    df = spark.range(1_600_000, numPartitions=1).selectExpr("id % 1599990 AS key")
    unique_df, candidates_df = dedup.split_duplicate_candidates(df, ["key"], 1_600_000)
    assert (
        max(values(hash_dfs[0].groupBy(spark_partition_id()).count(), "count"))
        <= 500_000
    )
    assert values(candidates_df.filter("key < 10"), "key") == sorted([*range(10)] * 2)
    assert unique_df.count() + candidates_df.count() == 1_600_000


def test_only_duplicate_trips_are_sorted_and_shuffled(spark, monkeypatch):
    duplicates = [
        trip(0),
        trip(1, extra=None),
        trip(2, fare_amount=NAN),
        reversal(trip(3)),
        trip(4, fare_amount=1.0),
    ]
    rows = [
        *map(trip, range(1_000)),
        *duplicates,
        *[trip(5, vendorid=None)] * 2,
        *[trip(6)] * 500,
    ]
    expected_df = silver(spark, rows)
    monkeypatch.setattr(dedup, "FEW_ROWS", 0)
    assert_same_rows(silver(spark, rows), expected_df)
    assert 6 <= count_shuffled_trips([silver(spark, rows)]) < 100


def test_new_trips_load_into_silver_and_fact_without_shuffle(spark, large_lake):
    first_batch = [*map(trip, range(500)), reversal(trip(2))]
    second_batch = [
        *(trip(DAY + start) for start in range(500)),
        trip(0, fare_amount=1.0),
        reversal(trip(1)),
        trip(2),
    ]
    with frames_written() as written_dfs:
        for name, rows in (("first", first_batch), ("second", second_batch)):
            load_trip_file(large_lake, name, make_df(spark, rows))
    assert (
        count_shuffled_trips(df for df in written_dfs if "trip_duration" in df.columns)
        < 100
    )
    assert_fact_trip_matches(large_lake, first_batch + second_batch)


@pytest.mark.parametrize(
    ("configured", "inside"),
    [("1g", "2048"), ("4096b", "2048"), ("1KB", "1KB"), ("9", "9")],
)
def test_max_partition_bytes_is_capped_then_restored(
    spark, configure, configured, inside
):
    configure({MAX_PARTITION_BYTES_CONF: configured})
    with splits_of_at_most(spark, 2048):
        assert spark.conf.get(MAX_PARTITION_BYTES_CONF) == inside
    assert spark.conf.get(MAX_PARTITION_BYTES_CONF) == configured


def test_rollback_avoids_full_shuffle_and_comparison_joins_only_rewritten_partitions(
    spark, large_lake
):
    fact_table = large_lake.fact_trip
    valid_rows = [trip(day + start) for day in (-DAY, 0) for start in range(300)]
    faulty_rows = [
        trip(0, fare_amount=1.0),
        reversal(trip(1)),
        trip(999, fare_amount=1.0),
    ]
    load_trip_file(large_lake, "all", make_df(spark, valid_rows + faulty_rows))
    before_df = fact_table.read()
    manifest = fact_table.manifest()
    with frames_written() as written_dfs:
        roll_back_trip_file(large_lake, "faulty", col("fare_amount") < 10)
    assert count_shuffled_trips(written_dfs) < 50
    diff_df = compare_facts(
        before_df,
        fact_table.read(),
        fact_table.in_partitions(fact_table.changed_since(manifest)),
    )
    assert values(diff_df, *diff_df.columns[1:]) == [
        (300, 0, 0, 0, 300, 4050),
        (300, 1, 1, 1, 300, 4050),
    ]
    assert count_shuffled_trips([diff_df]) == 600


def test_trip_with_changed_location_key_counts_as_replaced(spark):
    fact_df = to_fact(
        silver(spark, [*map(trip, range(9))]),
        to_dimension(clean_locations(make_df(spark, [zone(1)]))),
    )
    before_df, after_df = (
        fact_df.withColumn(
            "pu_location_sk",
            expr(f"array(pu_location_sk, NULL, 'other')[{index_expr}]"),
        )
        for index_expr in (
            "second(tpep_pickup_datetime) % 3",
            "second(tpep_pickup_datetime) div 3",
        )
    )
    assert values(
        compare_facts(before_df, after_df), "trips_before", "trips_replaced"
    ) == [(9, 6)]


def test_load_after_corrections_shuffles_only_late_and_conflicting_rows(
    spark, large_lake, many_keys, monkeypatch, tmp_path
):
    monkeypatch.setattr(tables, "RUN_ROWS", 100)
    load_trip_file(large_lake, "first", make_df(spark, [trip(0), trip(1)]))
    corrected = [trip(1, total_amount=20.0), trip(DAY, total_amount=30.0)]
    apply_corrections_to_lake(
        large_lake,
        make_df(spark, [correction(n, 1, row) for n, row in enumerate(corrected)]),
        "inbox",
    )
    on_time = [trip(DAY + start) for start in range(500)]
    late = [trip(0, fare_amount=1.0), trip(-DAY)]
    rows = [*late, *on_time, reversal(trip(1)), trip(tpep_pickup_datetime=None)]
    with frames_written() as written_dfs:
        load_trip_file(
            large_lake,
            "second",
            read_raw(spark, write_rows(tmp_path / "second.parquet", rows), "parquet"),
        )
    assert count_shuffled_trips(written_dfs) < 50
    assert large_lake.bronze_trips.read().count() == 2 + len(rows)
    assert_fact_trip_matches(large_lake, [*corrected, *late, *on_time[1:]])
