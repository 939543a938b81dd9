"""Audits of the rows rejected from silver and their reject reasons. Inputs are typed rows before deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_if, expr, isnan, isnull, lit

from lakestar.functions.numbers import round_to_cents, finite_or_null, sum_or_zero
from lakestar.operators.dedup import mark_least
from lakestar.operators.lookup import broadcast_if_small, look_up
from lakestar.operators.rules import (
    any_of,
    violates,
    first_violated_rule,
    is_valid_row,
    none_null,
)
from lakestar.plans import views
from lakestar.plans.lake import Lake
from lakestar.plans.silver import to_silver_trips
from lakestar.session import run_concurrently
from lakestar.sources.tables import Table
from lakestar.specs import CHARGES, CORE_MEASURES, ROUTE, TRIP_KEY, TRIPS


def with_reject_reason(typed: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first silver check each row fails, or null if it passes them all."""
    reason = first_violated_rule(
        {"null_key": none_null(TRIP_KEY), "duplicate": "is_least", **TRIPS.rules}
    )
    return (
        mark_least(typed, TRIP_KEY, "is_least")
        .withColumn("reason", reason)
        .drop("is_least")
    )


def split_into_silver_and_quarantine(
    typed: DataFrame, silver: Table, quarantine: Table
) -> None:
    """Overwrite the silver and quarantine tables, routing each row of ``typed`` to exactly one of them."""
    validated = with_reject_reason(typed)
    run_concurrently(
        typed.sparkSession,
        lambda: quarantine.overwrite(validated.filter("reason IS NOT NULL")),
        lambda: silver.overwrite(
            to_silver_trips(validated.filter("reason IS NULL").drop("reason"))
        ),
    )


def count_rule_violations(typed: DataFrame) -> DataFrame:
    """Count the violations of each rule per monthly file and vendor. A row may violate several rules."""
    valid_count = count_if(is_valid_row(TRIPS))
    return typed.groupBy("file_month", "vendor_id").agg(
        count("*").alias("row_count"),
        count_if(~none_null(TRIP_KEY)).alias("null_key"),
        # Null timestamps are reported under null_key, so only count non-null timestamps that are out of order.
        count_if(~expr(TRIPS.rules["time_order"])).alias("bad_time_order"),
        *(
            count_if(violates(TRIPS.rules[rule])).alias(f"bad_{rule}")
            for rule in ("distance", "fare", "total")
        ),
        valid_count.alias("valid_rows"),
        (valid_count / count("*")).alias("valid_share"),
        count_if(any_of(map(isnan, CORE_MEASURES))).alias("nan_rows"),
        count_if(any_of(isnull(name) | isnan(name) for name in CHARGES)).alias(
            "defaulted_rows"
        ),
    )


def reconcile_layers(typed: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by monthly file and bronze-to-fact load outcome."""
    zone_ids = broadcast_if_small(zones.select("location_id"))
    flagged = mark_least(typed, TRIP_KEY, "is_least")
    for location_col in ROUTE:
        flagged = look_up(
            flagged,
            zone_ids,
            location_col,
            "location_id",
            {"location_id": f"known_{location_col}"},
        )
    checks = {
        "null_key": none_null(TRIP_KEY),
        "duplicate": "is_least",
        "invalid": is_valid_row(TRIPS),
        "loaded_unmatched": none_null(
            f"known_{location_col}" for location_col in ROUTE
        ),
    }
    outcome = coalesce(first_violated_rule(checks), lit("loaded"))
    return flagged.groupBy("file_month", outcome.alias("outcome")).agg(
        count("*").alias("row_count"),
        round_to_cents(sum_or_zero(finite_or_null("total_amount"))).alias(
            "total_amount"
        ),
    )


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table and a quarantine table of all rejected rows, and return the quarantined rows."""
    lake = Lake(spark)
    quarantine = lake.table("silver/quarantined_trips")
    split_into_silver_and_quarantine(
        views.read_typed_trips(spark, data_dir), lake.silver_trips, quarantine
    )
    return quarantine.read()


def trip_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver rule violations per monthly file and vendor, to trace data quality issues to their source."""
    return count_rule_violations(
        views.read_typed_trips(spark, data_dir, keep=["file_month"])
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each monthly file's row counts and amounts between bronze and the fact table."""
    return reconcile_layers(
        views.read_typed_trips(spark, data_dir, keep=["file_month"]),
        views.read_zones(spark, data_dir),
    )
