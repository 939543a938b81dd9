"""Convert the local wall-clock times recorded by taxi meters to UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakestar.functions.times import minutes_between, wall_clock_to_instant
from lakestar.operators.rules import drop_null_rows
from lakestar.plans import views
from lakestar.specs import DROPOFF, PICKUP, TRIP_KEY

CITY_TIME_ZONE = "America/New_York"


def convert_trip_times(
    typed_df: DataFrame, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Return UTC pickup and dropoff times, plus wall-clock and elapsed durations, for each trip key without nulls.

    When daylight saving time ends, a dropoff that would precede its pickup is resolved to the repeated hour.
    """
    return (
        drop_null_rows(typed_df, TRIP_KEY)
        .select(*TRIP_KEY)
        .distinct()
        .withColumn("pickup_utc", wall_clock_to_instant(col(PICKUP), time_zone))
        .withColumn(
            "dropoff_utc",
            wall_clock_to_instant(
                col(DROPOFF), time_zone, not_before=col("pickup_utc")
            ),
        )
        .withColumn("wall_minutes", minutes_between(PICKUP, DROPOFF))
        .withColumn("true_minutes", minutes_between("pickup_utc", "dropoff_utc"))
    )


def trip_times_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert trip times to UTC, correcting durations that span a daylight saving transition."""
    return convert_trip_times(views.read_typed_trips(spark, data_dir))
