"""Integrity checks for the stored star schema, to run after a refresh and before downstream reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    to_date,
    when,
    xxhash64,
)

from lakestar.functions.numbers import sum_or_zero
from lakestar.functions.times import minutes_between
from lakestar.operators.dedup import keep_least
from lakestar.operators.lookup import broadcast_if_small, look_up
from lakestar.operators.rules import all_of, any_of, violates, none_null
from lakestar.plans.gold import ROLES, to_fact
from lakestar.plans.lake import Lake
from lakestar.plans.refresh import run_gold
from lakestar.plans.silver import write_silver_tables
from lakestar.specs import CHARGES, DROPOFF, LOCATIONS, PICKUP, TRIPS

# These checks can fail on a valid star schema, because vendors use location ids that are missing from the lookup.
WARNING_CHECKS = ("trips_without_zone",)


class IntegrityError(RuntimeError):
    """Raised when the stored star schema differs from what a rebuild from the silver tables would produce."""


def check_star_schema(
    fact: DataFrame, dimension: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return one row per integrity check with its ``severity`` and number of ``violations``."""
    expected = to_fact(silver, keep_least(dimension, LOCATIONS.key))
    results = (
        _check_dimension(dimension)
        .union(_check_fact(fact, dimension))
        .union(_reconcile_by_date(fact, expected))
    )
    severity = when(col("check_name").isin(*WARNING_CHECKS), "warning").otherwise(
        "error"
    )
    return results.select("check_name", severity.alias("severity"), "violations")


def check_lake(lake: Lake) -> DataFrame:
    """Run ``check_star_schema`` on the lake's stored tables."""
    return check_star_schema(
        lake.fact_trip.read(), lake.dim_location.read(), lake.silver_trips.read()
    )


def assert_star_integrity(lake: Lake) -> None:
    """Raise ``IntegrityError`` listing the failed checks, if any. Warnings are ignored."""
    failed_checks = (
        check_lake(lake).filter("severity = 'error' AND violations > 0").collect()
    )
    if failed_checks:
        raise IntegrityError(
            ", ".join(
                f"{row.check_name}: {row.violations}" for row in sorted(failed_checks)
            )
        )


def star_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and check uniqueness, referential integrity, row validity and consistency with silver."""
    lake = Lake(spark)
    write_silver_tables(lake, data_dir)
    run_gold(lake)
    return check_lake(lake)


def _check_dimension(dimension: DataFrame) -> DataFrame:
    checks = {
        "repeated_location_ids": count("location_id") - count_distinct("location_id"),
        "repeated_location_keys": count("location_sk") - count_distinct("location_sk"),
        "incomplete_locations": count_if(~none_null(["location_sk", *LOCATIONS.names])),
    }
    return _count_violations(dimension, checks)


def _check_fact(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    location_keys = broadcast_if_small(dimension.select("location_sk").distinct())
    for role in ROLES:
        fact = look_up(
            fact,
            location_keys,
            f"{role}_location_sk",
            "location_sk",
            {"location_sk": f"{role}_member"},
        )
    times_match = (col("trip_date") == to_date(PICKUP)) & (
        col("trip_duration") == minutes_between(PICKUP, DROPOFF)
    )
    dangling_key_conditions = (
        f"{role}_location_sk IS NOT NULL AND {role}_member IS NULL" for role in ROLES
    )
    violation_conditions = {
        "trips_with_dangling_key": any_of(dangling_key_conditions),
        "trips_without_zone": ~none_null(f"{role}_location_sk" for role in ROLES),
        "trips_breaking_a_rule": violates(
            none_null(["trip_sk", "vendor_id"]) & all_of(TRIPS.rules.values())
        ),
        "trips_with_unfilled_charge": any_of(
            f"{name} IS NULL OR isnan({name})" for name in CHARGES
        ),
        "trips_with_wrong_date_or_duration": violates(times_match),
    }
    return _count_violations(
        fact,
        {name: count_if(condition) for name, condition in violation_conditions.items()},
    )


def _reconcile_by_date(fact: DataFrame, expected: DataFrame) -> DataFrame:
    """Reconcile the fact table with silver without a join, by comparing row counts and hash sums per date."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*fact.columns, *map(isnull, fact.columns)).cast("decimal(28)")
    signed_actual, signed_expected = (
        df.select(
            "trip_date", lit(sign).alias("rows"), (sign * row_hash).alias("fingerprint")
        )
        for df, sign in ((fact, 1), (expected, -1))
    )
    has_mismatch = (F.sum("rows") != 0) | (F.sum("fingerprint") != 0)
    by_date = (
        signed_actual.union(signed_expected)
        .groupBy("trip_date")
        .agg(has_mismatch.cast("int").alias("differs"))
    )
    return _count_violations(by_date, {"dates_unlike_silver": sum_or_zero("differs")})


def _count_violations(df: DataFrame, count_exprs: Mapping[str, Column]) -> DataFrame:
    totals = df.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    return totals.unpivot([], list(count_exprs), "check_name", "violations")
