"""Revenue reports by location and time period."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    rank,
    try_divide,
    unix_date,
    year,
)

from lakestar.functions.numbers import share_of_total
from lakestar.functions.times import month_start
from lakestar.operators.lookup import look_up
from lakestar.operators.quantiles import compute_ntiles
from lakestar.plans import views
from lakestar.plans.dimensions import build_zone_history
from lakestar.reports.measures import revenue, speed_mph, trip_count
from lakestar.sources.files import read_input
from lakestar.specs import PICKUP

# The same calendar month in the last year without the central business district (CBD) fee and the first year with it.
MONTH_BEFORE_FEE = date(2024, 11, 1)
MONTH_AFTER_FEE = date(2025, 11, 1)


def roll_up_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, distance and average fare at four grains: location, borough, month and total."""
    location_totals = (
        views.filter_finite_trips(trips)
        .groupBy(month_start(PICKUP).alias("trip_month"), "pu_location_id")
        .agg(
            trip_count(),
            revenue(),
            F.sum("trip_distance").alias("distance"),
            F.sum("fare_amount").alias("fares"),
        )
    )
    grain = get(
        lit(["location", "borough", "month", "total"]), bit_count(grouping_id())
    )
    dimensions = ["trip_month", "borough", "pu_location_id"]
    sum_cols = ["trip_count", "revenue", "distance"]
    return (
        look_up(
            location_totals,
            zones,
            "pu_location_id",
            "location_id",
            {"borough": "borough"},
        )
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            (F.sum("fares") / F.sum("trip_count")).alias("avg_fare"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .select("grain", *dimensions, *sum_cols, "avg_fare")
    )


def revenue_by_zone_version(trips: DataFrame, zone_history: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup location and its zone attributes as of the trip date, null if unmatched."""
    daily_totals = _daily_revenue(trips)
    join_condition = (
        (col("pu_location_id") == col("location_id"))
        & (col("valid_from") <= col("trip_date"))
        & (col("is_current") | (col("trip_date") < col("valid_to")))
    )
    return (
        daily_totals.join(zone_history, join_condition, "left")
        .groupBy("pu_location_id", "borough", "zone")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("revenue").alias("revenue"),
            F.min("trip_date").alias("first_date"),
            F.max("trip_date").alias("last_date"),
        )
    )


def split_into_deciles(trips: DataFrame) -> DataFrame:
    """Split trips into deciles by total amount, with each decile's range, revenue and cumulative revenue share."""
    deciles = (
        compute_ntiles(views.filter_finite_trips(trips), "total_amount", 10)
        .groupBy(col("tile").alias("decile"))
        .agg(
            F.sum("count").alias("trip_count"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
            F.sum(col("total_amount") * col("count")).alias("revenue"),
        )
    )
    cumulative = F.sum("revenue").over(Window.orderBy("decile"))
    total = F.sum("revenue").over(Window.partitionBy())
    return deciles.withColumn("cumulative_share", try_divide(cumulative, total))


def compute_rolling_revenue(trips: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day and month-to-date revenue per pickup location, and its daily rank by trip count."""
    trailing_7d_window = (
        Window.partitionBy("pu_location_id")
        .orderBy(unix_date("trip_date"))
        .rangeBetween(-6, 0)
    )
    mtd_window = Window.partitionBy("pu_location_id", month_start("trip_date")).orderBy(
        "trip_date"
    )
    rank_window = Window.partitionBy("trip_date").orderBy(desc("trip_count"))
    return _daily_revenue(trips).withColumns(
        {
            "revenue_7d": F.sum("revenue").over(trailing_7d_window),
            "revenue_mtd": F.sum("revenue").over(mtd_window),
            "day_rank": rank().over(rank_window),
        }
    )


def compute_month_over_month(trips: DataFrame) -> DataFrame:
    """Compare each pickup location's monthly trips and revenue with the previous calendar month."""
    monthly_totals = (
        views.filter_finite_trips(trips)
        .groupBy("pu_location_id", month_start(PICKUP).alias("trip_month"))
        .agg(trip_count(), revenue())
    )
    month_index = year("trip_month") * 12 + F.month("trip_month")
    previous_month_window = (
        Window.partitionBy("pu_location_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        monthly_totals.withColumn(
            "previous_trips",
            coalesce(F.sum("trip_count").over(previous_month_window), lit(0)),
        )
        .withColumn(
            "previous_revenue",
            coalesce(F.sum("revenue").over(previous_month_window), lit(0)),
        )
        .withColumn("revenue_ratio", try_divide("revenue", "previous_revenue"))
        .withColumn("month_share", share_of_total("trip_count", "trip_month"))
    )


def compare_fee_periods(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare speed and price per pickup location across two periods, with the share of later trips paying the fee."""

    def summarize(trips: DataFrame, period: str, *extra_measures: Column) -> DataFrame:
        return (
            views.filter_plausible_trips(trips)
            .groupBy("pu_location_id")
            .agg(
                count("*").alias(f"trips_{period}"),
                speed_mph(F.sum("trip_distance"), F.sum("trip_duration")).alias(
                    f"speed_{period}"
                ),
                avg("total_amount").alias(f"avg_total_{period}"),
                *extra_measures,
            )
        )

    fee_share = (count_if(col("cbd_congestion_fee") > 0) / count("*")).alias(
        "fee_share"
    )
    joined = summarize(before, "before").join(
        summarize(after, "after", fee_share), "pu_location_id", "full"
    )
    measure_cols = [
        f"{measure}_{period}"
        for measure in ("trips", "speed", "avg_total")
        for period in ("before", "after")
    ]
    return joined.fillna(0, ["trips_before", "trips_after"]).select(
        "pu_location_id", *measure_cols, "fee_share"
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue by month, pickup borough and location, with subtotals and a grand total."""
    return roll_up_revenue(
        views.trips(spark, data_dir), views.read_zones(spark, data_dir)
    )


def revenue_by_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue by the zone name and borough in effect on each trip date."""
    zone_history = build_zone_history(read_input(spark, data_dir, "zone_releases"))
    return revenue_by_zone_version(views.trips(spark, data_dir), zone_history)


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue concentration by decile of trip total."""
    return split_into_deciles(views.trips(spark, data_dir))


def zone_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per pickup location, with trailing 7-day and month-to-date totals and a daily rank."""
    return compute_rolling_revenue(views.trips(spark, data_dir))


def zone_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month growth in trips and revenue per pickup location."""
    return compute_month_over_month(views.trips(spark, data_dir))


def congestion_fee_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speed and price per pickup location for the same calendar month before and after the CBD fee began."""
    before = _filter_by_pickup_month(
        views.legacy_trips(spark, data_dir), MONTH_BEFORE_FEE
    )
    return compare_fee_periods(
        before, _filter_by_pickup_month(views.trips(spark, data_dir), MONTH_AFTER_FEE)
    )


def _daily_revenue(trips: DataFrame) -> DataFrame:
    return (
        views.filter_finite_trips(trips)
        .groupBy("pu_location_id", "trip_date")
        .agg(trip_count(), revenue())
    )


def _filter_by_pickup_month(trips: DataFrame, month: date) -> DataFrame:
    # A range predicate on the pickup timestamp is pushed down to the scan; a filter on the derived month is not.
    return trips.filter(
        (col(PICKUP) >= month) & (col(PICKUP) < add_months(lit(month), 1))
    )
