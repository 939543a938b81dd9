"""Finance reports on how corrections and reversals affect previously reported figures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lit,
    row_number,
    to_date,
    when,
)

from lakestar.functions.numbers import (
    round_to_cents,
    finite_or_null,
    is_finite,
    sum_or_zero,
)
from lakestar.functions.times import month_start
from lakestar.operators.dedup import keep_latest
from lakestar.operators.lookup import broadcast_if_small, splittable_join
from lakestar.operators.rules import is_valid_row, drop_null_rows
from lakestar.operators.schema import enforce_schema
from lakestar.plans import views
from lakestar.plans.corrections import VERSION_COLUMNS
from lakestar.sources.files import read_input
from lakestar.sources.scratch import materialize
from lakestar.specs import PICKUP, TRIP_KEY, TRIPS


def restate_revenue(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute the day-over-day trip and revenue changes caused by raw corrections, per trip month and issue date.

    Non-finite totals count as 0. Summed over all issue dates, the changes equal the difference between the corrected
    and original tables.
    """
    amount = coalesce(finite_or_null("total_amount"), lit(0))
    typed = drop_null_rows(
        enforce_schema(corrections, TRIPS.fields, keep=VERSION_COLUMNS), TRIP_KEY
    )
    corrected_amounts = typed.select(
        *TRIP_KEY,
        *VERSION_COLUMNS,
        to_date("issued_at").alias("issue_date"),
        when(is_valid_row(TRIPS), amount).alias("new")
    )
    latest_per_day = keep_latest(
        corrected_amounts, [*TRIP_KEY, "issue_date"], VERSION_COLUMNS
    )
    window = Window.partitionBy(*TRIP_KEY).orderBy("issue_date")
    previous_amount = when(row_number().over(window) == 1, col("original")).otherwise(
        lag("new").over(window)
    )
    old_amount = col("old")
    new_amount = col("new")
    return (
        latest_per_day.join(
            trips.select(*TRIP_KEY, amount.alias("original")), list(TRIP_KEY), "left"
        )
        .withColumn("old", previous_amount)
        .groupBy(month_start(PICKUP).alias("trip_month"), "issue_date")
        .agg(
            count_if(old_amount.isNull() & new_amount.isNotNull()).alias("trips_added"),
            count_if(old_amount.isNotNull() & new_amount.isNull()).alias(
                "trips_removed"
            ),
            count_if(old_amount != new_amount).alias("trips_repriced"),
            round_to_cents(sum_or_zero(new_amount) - sum_or_zero(old_amount)).alias(
                "revenue_change"
            ),
        )
    )


def reconcile_reversed_trips(typed: DataFrame) -> DataFrame:
    """Return bill and reversal counts with billed and net amounts for each non-null trip key that has a reversal.

    Silver drops these trips entirely, which is correct for ``cancelled`` trips but loses revenue for ``rebilled``
    ones. ``over_refunded`` trips were refunded more than they were billed. Exact duplicate rows count once.
    """
    total = col("total_amount")
    records = (
        drop_null_rows(typed, TRIP_KEY)
        .filter(is_finite("total_amount"))
        .select(*TRIPS.names)
    )
    reversed_keys = broadcast_if_small(
        materialize(records.filter(total < 0).select(*TRIP_KEY).distinct())
    )
    balances = (
        splittable_join(records, reversed_keys, TRIP_KEY, "left_semi")
        .distinct()
        .groupBy(*TRIP_KEY)
        .agg(
            count_if(total >= 0).alias("bills"),
            count_if(total < 0).alias("reversals"),
            round_to_cents(F.sum(greatest(total, lit(0)))).alias("billed_amount"),
            round_to_cents(F.sum(total)).alias("net_amount"),
        )
    )
    net_amount = col("net_amount")
    outcome = (
        when(net_amount > 0, "rebilled")
        .when(net_amount < 0, "over_refunded")
        .otherwise("cancelled")
    )
    return balances.withColumn("outcome", outcome)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each nightly batch of corrections changed monthly trip counts and revenue."""
    return restate_revenue(
        views.trips(spark, data_dir), read_input(spark, data_dir, "trip_corrections")
    )


def reversed_trip_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the net amount of each reversed trip, to show the revenue excluded from silver."""
    return reconcile_reversed_trips(views.read_typed_trips(spark, data_dir))
