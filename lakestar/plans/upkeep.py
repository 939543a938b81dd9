"""Maintenance jobs that apply rollbacks, backfills, corrections and incremental loads to a refreshed lake."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, hour, lit, struct, when

from lakestar.functions.keys import surrogate_key
from lakestar.functions.numbers import round_to_cents, finite_or_null, sum_or_zero
from lakestar.plans.bronze import (
    load_bronze_locations,
    stage_lookup,
    overwrite_bronze_trips,
)
from lakestar.plans.corrections import apply_corrections_to_lake
from lakestar.plans.gold import ROLES, read_fact
from lakestar.plans.incremental import load_trip_file, roll_back_trip_file
from lakestar.plans.lake import Lake
from lakestar.plans.refresh import run_all, run_from_bronze
from lakestar.plans.repair import apply_releases
from lakestar.session import run_concurrently
from lakestar.sources.files import input_path, read_input
from lakestar.sources.replay import split_by_date
from lakestar.specs import LEGACY_OPTIONAL_COLUMNS, PICKUP, TRIP_KEY

ROLLBACK_MONTH = date(2025, 10, 1)


def roll_back_month(lake: Lake, month: date) -> None:
    """Remove all rows whose ``file_month`` is ``month`` from the lake, regardless of how they were loaded."""
    roll_back_trip_file(lake, month.isoformat(), col("file_month") == month)


def compare_facts(
    before: DataFrame, after: DataFrame, is_rewritten: Column | None = None
) -> DataFrame:
    """Compare two stored fact table versions by date, reporting trip counts, changes and the resulting revenue.

    Dates that do not match ``is_rewritten`` use the same files in both versions, so they are counted without a join.
    """
    is_rewritten = lit(True) if is_rewritten is None else is_rewritten
    join_key = [*TRIP_KEY, "trip_date"]
    old, new = (
        df.filter(is_rewritten).select(
            *join_key,
            _comparison_struct(df.drop("trip_sk", *join_key).columns).alias(name),
        )
        for df, name in ((before, "old"), (after, "new"))
    )
    compared = old.join(new, join_key, "full").selectExpr(
        "trip_date",
        "old IS NOT NULL AS was",
        "new IS NOT NULL AS stays",
        "old != new AS differs",
        "new.total_amount",
    )
    unchanged = after.filter(~is_rewritten).selectExpr(
        "trip_date", "true AS was", "true AS stays", "false AS differs", "total_amount"
    )
    return (
        compared.unionByName(unchanged)
        .groupBy("trip_date")
        .agg(
            count_if("was").alias("trips_before"),
            count_if(~col("stays")).alias("trips_removed"),
            count_if(~col("was")).alias("trips_restored"),
            count_if("differs").alias("trips_replaced"),
            count_if("stays").alias("trips_after"),
            round_to_cents(sum_or_zero(finite_or_null("total_amount"))).alias(
                "revenue_after"
            ),
        )
    )


def trip_file_withdrawal(
    spark: SparkSession, data_dir: str, month: date = ROLLBACK_MONTH
) -> DataFrame:
    """Refresh a lake, roll back one monthly file, and report the impact on the fact table by date."""
    lake = Lake(spark, by_date=True)
    run_all(lake, input_path(data_dir, "raw_trips"), stage_lookup(spark, data_dir))
    fact = lake.fact_trip
    before = fact.read()
    manifest_before = fact.manifest()
    roll_back_month(lake, month)
    return compare_facts(
        before, fact.read(), fact.in_partitions(fact.changed_since(manifest_before))
    )


def lake_maintenance_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, apply backfills, corrections, monthly files and zone releases, and return the fact table."""
    lake = Lake(spark, by_date=True)
    (first_batch, first_month), *later_batches = split_by_date(
        read_input(spark, data_dir, "raw_trips"), "file_month"
    )
    run_concurrently(
        spark,
        lambda: overwrite_bronze_trips(lake, first_batch, first_month.isoformat()),
        lambda: load_bronze_locations(lake, stage_lookup(spark, data_dir)),
    )
    run_from_bronze(lake)

    legacy = read_input(spark, data_dir, "legacy_trips")
    is_morning = (hour(PICKUP) < 12).eqNullSafe(True)
    load_trip_file(
        lake, "legacy mornings", legacy.filter(is_morning), LEGACY_OPTIONAL_COLUMNS
    )
    apply_corrections_to_lake(
        lake,
        read_input(spark, data_dir, "trip_corrections"),
        input_path(data_dir, "trip_corrections"),
    )
    for batch, month in later_batches:
        load_trip_file(lake, month.isoformat(), batch)
    load_trip_file(
        lake, "legacy remainder", legacy.filter(~is_morning), LEGACY_OPTIONAL_COLUMNS
    )
    apply_releases(
        lake,
        split_by_date(read_input(spark, data_dir, "zone_releases"), "release_date"),
    )
    return read_fact(lake)


def _comparison_struct(columns: list[str]) -> Column:
    """Build a compact struct that is equal for two versions of a trip if and only if all ``columns`` are equal.

    A location key is almost always the hash of the id both versions share, so its value is included only when it isn't.
    """
    fields = {name: col(name) for name in columns}
    for role in ROLES:
        stored_key = col(f"{role}_location_sk")
        matches_hash = stored_key.eqNullSafe(surrogate_key(f"{role}_location_id"))
        fields |= {
            f"{role}_is_usual": matches_hash,
            f"{role}_location_sk": when(~matches_hash, stored_key),
        }
    return struct(*(value.alias(name) for name, value in fields.items()))
