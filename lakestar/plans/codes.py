"""Additional star schema dimensions: a date dimension and a junk dimension of trip code combinations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    explode,
    last_day,
    lit,
    quarter,
    sequence,
    sha2,
    struct,
    to_json,
    trim,
    weekday,
    weekofyear,
    when,
    year,
)

from lakestar.functions.times import (
    HOUR,
    month_start,
    seconds_between,
    wall_clock_to_instant,
)
from lakestar.plans import views
from lakestar.plans.instants import CITY_TIME_ZONE
from lakestar.plans.lake import Lake
from lakestar.specs import PAYMENT_NAMES, RATE_NAMES, UNKNOWN

CODE_COLUMNS = ("vendor_id", "payment_type", "rate_code_id", "was_stored")


def to_date_dimension(
    trips_df: DataFrame, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Return one row per day of each month that has trips, so reports can include days with no trips.

    ``clock_hours`` is the length of the day in ``time_zone``. It is not 24 on daylight saving transitions, which
    affects hourly rates.
    """
    months_df = trips_df.select(month_start("trip_date").alias("trip_month")).distinct()
    days_df = months_df.withColumn(
        "trip_date", explode(sequence("trip_month", last_day("trip_month")))
    )
    day_bounds = (
        wall_clock_to_instant(
            date_add("trip_date", offset).cast("timestamp"), time_zone
        )
        for offset in (0, 1)
    )
    return days_df.select(
        "trip_date",
        "trip_month",
        year("trip_date").alias("year"),
        quarter("trip_date").alias("quarter"),
        weekofyear("trip_date").alias("iso_week"),
        (weekday("trip_date") + 1).alias("day_of_week"),
        date_format("trip_date", "EEEE").alias("day_name"),
        (seconds_between(*day_bounds) / HOUR).alias("clock_hours"),
    )


def with_codes_sk(trips_df: DataFrame) -> DataFrame:
    """Add ``codes_sk`` (the code dimension's surrogate key) and ``was_stored`` to silver or fact rows.

    ``was_stored`` is the store-and-forward flag as a boolean, ignoring case and padding, or null if it is not Y or N.
    The key hashes the codes as JSON because string concatenation would lose the position of nulls.
    """
    flag = trim("store_and_fwd_flag")
    flagged_df = trips_df.withColumn(
        "was_stored", when(flag.isin("Y", "y"), True).when(flag.isin("N", "n"), False)
    )
    codes_json = to_json(struct(*CODE_COLUMNS), {"ignoreNullFields": "false"})
    return flagged_df.withColumn("codes_sk", sha2(codes_json, 256))


def to_code_dimension(trips_df: DataFrame) -> DataFrame:
    """Return one row per observed combination of vendor, payment type, rate code and flag, with readable names."""
    combinations_df = trips_df.groupBy(
        "vendor_id", "payment_type", "rate_code_id", "store_and_fwd_flag"
    ).count()
    return (
        with_codes_sk(combinations_df)
        .groupBy("codes_sk", *CODE_COLUMNS)
        .agg(
            _code_to_name("payment_type", PAYMENT_NAMES).alias("payment_name"),
            _code_to_name("rate_code_id", RATE_NAMES).alias("rate_name"),
            F.sum("count").alias("trip_count"),
        )
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a date dimension covering every day of the months that have trips."""
    dimension = Lake(spark).table("gold/dim_date")
    dimension.overwrite(to_date_dimension(views.trips(spark, data_dir)))
    return dimension.read()


def dim_trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a junk dimension that labels each code combination found in the trips."""
    dimension = Lake(spark).table("gold/dim_trip_codes")
    dimension.overwrite(to_code_dimension(views.trips(spark, data_dir)))
    return dimension.read()


def _code_to_name(code_column: str, names: Mapping[int, str]) -> Column:
    return coalesce(
        *(when(col(code_column) == code, name) for code, name in names.items()),
        lit(UNKNOWN)
    )
