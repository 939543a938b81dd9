"""Reports on payment types, charges and tips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lakestar.functions.numbers import round_to_cents, sum_or_zero
from lakestar.functions.times import month_start
from lakestar.operators.quantiles import exact_quantiles
from lakestar.operators.rules import any_of, violates
from lakestar.plans import views
from lakestar.reports.measures import revenue, trip_count
from lakestar.specs import CHARGES, PAYMENT_TYPES, PICKUP, ROUTE

PLAUSIBLE_PASSENGERS = (1, 9)

# Lower bounds of the distance bands, in miles.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)


def cube_trips(trips: DataFrame) -> DataFrame:
    """Build a cube of trip measures over vendor, payment type and rate code.

    ``rolled_up`` is the grouping ID, with a bit set for each rolled-up dimension. Trips are pre-aggregated by route,
    so the cube's eightfold row expansion applies to the aggregates rather than to individual trips.
    """
    dimensions = ["vendor_id", "payment_type", "rate_code_id"]
    passengers = when(
        col("passenger_count").between(*PLAUSIBLE_PASSENGERS), col("passenger_count")
    )
    route_totals = (
        views.filter_finite_trips(trips)
        .groupBy(*dimensions, *ROUTE)
        .agg(
            trip_count(),
            revenue(),
            F.sum(passengers).alias("passengers"),
            count(passengers).alias("parties"),
        )
    )
    measures = {
        "trip_count": F.sum("trip_count"),
        "revenue": F.sum("revenue"),
        "route_count": count_distinct(*ROUTE),
        "avg_passengers": try_divide(F.sum("passengers"), F.sum("parties")),
    }
    cube = route_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return cube.select("rolled_up", *dimensions, *measures)


def compute_payment_mix(trips: DataFrame) -> DataFrame:
    """Compute daily trips and revenue, overall and by payment type. Unmapped and null codes count as ``other``."""
    conditions = {
        name: col("payment_type") == code for name, code in PAYMENT_TYPES.items()
    }
    conditions["other"] = violates(any_of(conditions.values()))
    daily_totals = (
        views.filter_finite_trips(trips)
        .groupBy("trip_date")
        .agg(
            trip_count(),
            revenue(),
            *(
                count_if(cond).alias(f"{name}_trips")
                for name, cond in conditions.items()
            ),
            *(
                sum_or_zero(when(cond, col("total_amount"))).alias(f"{name}_revenue")
                for name, cond in conditions.items()
            ),
        )
    )
    return daily_totals.withColumn("card_share", col("card_trips") / col("trip_count"))


def break_down_charges(trips: DataFrame) -> DataFrame:
    """Return one row per month, vendor and charge type. Charges are unpivoted only after aggregation."""
    charge_structs = (
        struct(
            lit(charge).alias("charge"),
            count_if(col(charge) != 0).alias("charged_trips"),
            (count_if(col(charge) != 0) / count("*")).alias("charged_share"),
            round_to_cents(F.sum(charge)).alias("amount"),
        )
        for charge in CHARGES
    )
    return (
        views.filter_finite_trips(trips)
        .groupBy(month_start(PICKUP).alias("trip_month"), "vendor_id")
        .agg(array(*charge_structs).alias("statement"))
        .select("trip_month", "vendor_id", inline("statement"))
    )


def summarize_tips_by_band(trips: DataFrame) -> DataFrame:
    """Compute tip frequency and rates for card payments by vendor and distance band. Cash tips are not recorded."""
    band = greatest(
        *(when(col("trip_distance") >= miles, miles) for miles in DISTANCE_BANDS)
    )
    tip = greatest("tip_amount", lit(0.0))
    group_keys = ["vendor_id", "band_from"]
    card_trips = (
        views.filter_finite_trips(trips)
        .filter(
            (col("payment_type") == PAYMENT_TYPES["card"]) & (col("fare_amount") > 0)
        )
        .withColumns({"band_from": band, "trip_rate": tip / col("fare_amount")})
    )
    totals = card_trips.groupBy(*group_keys).agg(
        trip_count(),
        (count_if(tip > 0) / count("*")).alias("tipped_share"),
        (F.sum(tip) / F.sum("fare_amount")).alias("tip_rate"),
    )
    # Nearly all tip rates are between 0 and 1, so the quantile blocks must be fine-grained.
    medians = exact_quantiles(
        card_trips,
        group_keys,
        {"median_tip_rate": ("trip_rate", 0.5)},
        blocks_per_doubling=256,
    )
    return totals.join(medians.drop("row_count"), group_keys)


def vendor_payment_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip measures for every combination of vendor, payment type and rate code, for slicing in dashboards."""
    return cube_trips(views.trips(spark, data_dir))


def daily_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trips and revenue pivoted by payment type."""
    return compute_payment_mix(views.trips(spark, data_dir))


def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the taxes, tolls, tips and surcharges collected per month and vendor."""
    return break_down_charges(views.trips(spark, data_dir))


def tipping_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tip frequency and rates for card payments by vendor and distance band."""
    return summarize_tips_by_band(views.trips(spark, data_dir))
