"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lakestar.analytics.estimates import approx_heavy_routes
from lakestar.operators.lookup import broadcast_if_small, look_up, splittable_join
from lakestar.plans import views
from lakestar.plans.gold import build_fact_from_silver, write_dimension
from lakestar.plans.lake import Lake
from lakestar.plans.silver import write_silver_trips
from lakestar.quality.rejects import layer_reconciliation, trip_quarantine
from lakestar.reports.payments import daily_payment_mix
from lakestar.reports.revenue import congestion_fee_before_after
from tests.writes import frames_written


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def built_lake(spark, city):
    lake = Lake(spark, by_date=True)
    write_silver_trips(lake, city)
    write_dimension(lake, city)
    return lake


def test_silver_partially_deduplicates_before_single_shuffle(spark, city, plan_of):
    _, before_shuffle = plan_of(views.trips(spark, city)).split(
        "Exchange hashpartitioning"
    )
    assert "partial_min" in before_shuffle
    assert "IsNotNull(pulocationid)" in before_shuffle


@pytest.mark.parametrize("job", [trip_quarantine, layer_reconciliation])
def test_audits_shuffle_full_rows_only_for_duplicate_keys(spark, city, plan_of, job):
    with frames_written() as written_dfs:
        written_dfs.append(job(spark, city))
    plans = [plan for plan in map(plan_of, written_dfs) if "raw_trips" in plan]
    (dedup_plan,) = (
        plan for plan in plans if "hashpartitioning(tpep_pickup_datetime" in plan
    )
    assert "LeftSemi" in dedup_plan.rsplit("Exchange hashpartitioning", 1)[1]


def test_fact_is_built_without_shuffle(built_lake, plan_of):
    plan = plan_of(build_fact_from_silver(built_lake))
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan


def test_broadcast_limit_applies_to_uncompressed_dimension_size(spark, plan_of):
    dimension_df = spark.range(100).withColumn("name", lit("x" * 1000))
    for limit, expected_join in (
        (200_000, "BroadcastHashJoin"),
        (50_000, "SortMergeJoin"),
    ):
        lookup_df = broadcast_if_small(dimension_df, limit)
        assert expected_join in plan_of(
            look_up(
                spark.range(5).toDF("ref"), lookup_df, "ref", "id", {"name": "name"}
            )
        )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, plan_of, configure
):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{name}": "20k" for name in size_configs})
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id < 5000, id, 0) AS key", "hash(id) AS value"
    )
    joined_df = splittable_join(
        df, df.groupBy("key").count().filter("count > 1"), ["key"]
    )
    result_df = joined_df.groupBy("key").agg(count("*"), F.max("value"))
    assert [row[:2] for row in result_df.collect()] == [(0, 95_001)]
    assert "skew=true" in plan_of(result_df)


def test_lake_report_prunes_unused_columns(spark, built_lake, plan_of):
    plan = plan_of(daily_payment_mix(spark, built_lake.base_folder))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["trip_distance", "payment_type", "fare_amount", "total_amount"]


def test_sketch_prunes_columns_and_aggregates_before_shuffle(spark, city, plan_of):
    _, before_shuffle = plan_of(approx_heavy_routes(spark, city)).split(
        "Exchange hashpartitioning"
    )
    assert "partial_approx_top_k" in before_shuffle
    assert (
        "ReadSchema: struct<pulocationid:int,dolocationid:int,file_month:date>"
        in before_shuffle
    )


def test_date_filter_prunes_partitions(spark, built_lake, plan_of):
    plan = plan_of(
        views.trips(spark, built_lake.base_folder).filter("trip_date = '2025-11-05'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2025-11-05", plan)


def test_pickup_range_filter_is_pushed_down_through_deduplication(spark, city, plan_of):
    plan = plan_of(congestion_fee_before_after(spark, city))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-11-01" in plan
