"""Lazy DataFrame views of the raw, typed and cleaned trips and zones in a data directory.

The directory holds either a built lake or raw input tables. For a lake, the views read the stored bronze and silver
tables, so reports scan only the columns and dates they need. Raw input yields the same rows, cleaned on the fly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from lakestar.functions.numbers import is_finite
from lakestar.functions.times import month_start
from lakestar.operators.audit import drop_audit
from lakestar.operators.rules import filter_valid_rows
from lakestar.operators.schema import enforce_schema
from lakestar.plans.lake import Lake
from lakestar.plans.silver import clean_locations, clean_trips
from lakestar.sources.files import read_input
from lakestar.specs import (
    CORE_MEASURES,
    DROPOFF,
    LEGACY_OPTIONAL_COLUMNS,
    PICKUP,
    TRIPS,
)

# Valid trips outside these limits mostly come from meters left running or reset, and would skew speeds and model fits.
PLAUSIBLE_MINUTES = (1, 180)
PLAUSIBLE_MILES = 100


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip rows as delivered."""
    bronze = Lake(spark, data_dir).bronze_trips
    return (
        drop_audit(bronze.read()).drop("trip_date")
        if bronze.exists()
        else read_input(spark, data_dir, "raw_trips")
    )


def raw_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone lookup as delivered."""
    bronze = Lake(spark, data_dir).bronze_locations
    return (
        drop_audit(bronze.read())
        if bronze.exists()
        else read_input(spark, data_dir, "raw_zones")
    )


def read_typed_trips(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read all raw trips with silver column names and types, plus the ``keep`` columns. No rules are applied."""
    return enforce_schema(raw_trips(spark, data_dir), TRIPS.fields, keep)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver trips, deriving them from raw data if the table does not exist."""
    silver = Lake(spark, data_dir).silver_trips
    return (
        drop_audit(silver.read())
        if silver.exists()
        else clean_trips(raw_trips(spark, data_dir))
    )


def legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy-schema trips and convert them to silver."""
    return clean_trips(
        read_input(spark, data_dir, "legacy_trips"), optional=LEGACY_OPTIONAL_COLUMNS
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver locations, deriving them from raw data if the table does not exist."""
    silver = Lake(spark, data_dir).silver_locations
    return (
        drop_audit(silver.read())
        if silver.exists()
        else clean_locations(raw_zones(spark, data_dir))
    )


def read_delivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``month`` column with the first day of each month for which a trip file was delivered."""
    return (
        raw_trips(spark, data_dir)
        .select(month_start("file_month").alias("month"))
        .distinct()
    )


def filter_finite_trips(silver: DataFrame) -> DataFrame:
    """Keep trips with a finite distance, fare and total. Silver allows NaN, which would propagate through sums."""
    return filter_valid_rows(silver, map(is_finite, CORE_MEASURES))


def filter_plausible_trips(silver: DataFrame) -> DataFrame:
    """Keep trips with finite measures and a duration and distance within the plausible limits."""
    conditions = [
        col("trip_duration").between(*PLAUSIBLE_MINUTES),
        col("trip_distance") <= PLAUSIBLE_MILES,
    ]
    return filter_valid_rows(filter_finite_trips(silver), conditions)


def explode_trip_ends(silver: DataFrame, *keep: str) -> DataFrame:
    """Explode each trip into a pickup and a dropoff row (``trip_end``, ``location_id``, ``time``) in one pass."""
    trip_ends = (
        struct(
            lit(end).alias("trip_end"),
            col(location_col).alias("location_id"),
            col(time_col).alias("time"),
        )
        for end, location_col, time_col in (
            ("pickup", "pu_location_id", PICKUP),
            ("dropoff", "do_location_id", DROPOFF),
        )
    )
    return silver.select(inline(array(*trip_ends)), *keep)
