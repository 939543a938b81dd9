"""Vendor data quality checks: billing mismatches and reporting gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakestar.functions.numbers import round_to_cents
from lakestar.functions.times import MINUTE
from lakestar.operators.rules import drop_null_rows
from lakestar.operators.temporal import compute_block_spans, find_gaps
from lakestar.plans import views
from lakestar.specs import CHARGES, PICKUP, TRIP_KEY

AMOUNT_TOLERANCE = 0.005


def find_total_mismatches(trips: DataFrame) -> DataFrame:
    """Return trips whose total differs from the sum of the fare and all charges by more than half a cent."""
    itemized_amount = sum(map(col, CHARGES), col("fare_amount"))
    difference = col("total_amount") - itemized_amount
    mismatches = views.filter_finite_trips(trips).filter(
        F.abs(difference) > AMOUNT_TOLERANCE
    )
    return mismatches.select(
        *TRIP_KEY,
        "total_amount",
        round_to_cents(itemized_amount).alias("itemized_amount"),
        round_to_cents(difference).alias("difference")
    )


def find_reporting_gaps(typed: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Find gaps longer than ``threshold_minutes`` between each vendor's consecutive pickups."""
    threshold_seconds = threshold_minutes * MINUTE
    spans = compute_block_spans(
        drop_null_rows(typed, ["vendor_id", PICKUP]),
        ["vendor_id"],
        PICKUP,
        threshold_seconds,
    )
    return find_gaps(spans, ["vendor_id"], threshold_seconds)


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips whose billed total differs from the sum of the fare and charges."""
    return find_total_mismatches(views.trips(spark, data_dir))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of more than an hour in which a vendor recorded no pickups, valid or invalid."""
    return find_reporting_gaps(views.read_typed_trips(spark, data_dir))
