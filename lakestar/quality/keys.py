"""Audits of trip keys, surrogate keys and location references."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    months_between,
    struct,
    to_date,
)

from lakestar.functions.times import month_start
from lakestar.operators.dedup import keep_least, find_duplicate_candidates
from lakestar.operators.rules import violates, is_valid_row, drop_null_rows
from lakestar.operators.schema import enforce_schema
from lakestar.plans import views
from lakestar.plans.gold import TRIP_SK_COLUMNS, trip_sk
from lakestar.specs import LOCATIONS, PICKUP, TRIP_KEY, TRIPS


def audit_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return one row per non-null trip key that appears in multiple raw rows.

    Versions are distinguished by their raw values, since casting maps all unparseable values to null.
    ``valid_trip_lost`` flags keys that have a valid row but miss silver because deduplication keeps an invalid one.
    """
    raw_values = struct(
        *(field.source for field in TRIPS.fields if field.name not in TRIP_KEY)
    )
    typed = enforce_schema(
        raw.withColumn("version", raw_values),
        TRIPS.fields,
        keep=["version", "file_month"],
    )
    count_exprs = {
        "row_count": count("*"),
        "version_count": count_distinct("version"),
        "file_count": count_distinct("file_month"),
        "valid_rows": count_if(is_valid_row(TRIPS)),
    }
    candidates = find_duplicate_candidates(drop_null_rows(typed, TRIP_KEY), TRIP_KEY)
    deduped = keep_least(
        candidates,
        TRIP_KEY,
        measures=[expr.alias(name) for name, expr in count_exprs.items()],
    )
    valid_trip_lost = (col("valid_rows") > 0) & violates(is_valid_row(TRIPS))
    return deduped.filter("row_count > 1").select(
        *TRIP_KEY, *count_exprs, valid_trip_lost.alias("valid_trip_lost")
    )


def find_trip_sk_collisions(trips: DataFrame) -> DataFrame:
    """Return one row per ``trip_sk`` shared by multiple trips. Only the colliding groups are hashed."""
    groups = find_duplicate_candidates(trips, TRIP_SK_COLUMNS).groupBy(*TRIP_SK_COLUMNS)
    counts = groups.agg(
        count("*").alias("trip_count"),
        count_distinct("pu_location_id").alias("pickup_locations"),
        count_distinct("do_location_id").alias("dropoff_locations"),
    )
    return counts.filter("trip_count > 1").select(trip_sk(), "*")


def find_unmatched_locations(
    trips: DataFrame, zones: DataFrame, raw_zones: DataFrame
) -> DataFrame:
    """List pickup and dropoff ids missing from ``zones``, as ``rejected`` if in ``raw_zones`` and ``absent`` if not."""
    location_usage = (
        views.explode_trip_ends(trips, "trip_date")
        .groupBy("trip_end", "location_id")
        .agg(
            count("*").alias("trip_count"),
            F.min("trip_date").alias("first_date"),
            F.max("trip_date").alias("last_date"),
        )
    )
    raw_ids = (
        enforce_schema(raw_zones, LOCATIONS.fields)
        .select("location_id", lit("rejected").alias("cause"))
        .distinct()
    )
    unmatched = location_usage.join(zones, "location_id", "left_anti").join(
        raw_ids, "location_id", "left"
    )
    columns = [
        "trip_end",
        "location_id",
        "cause",
        "trip_count",
        "first_date",
        "last_date",
    ]
    return unmatched.fillna({"cause": "absent"}).select(*columns)


def measure_lateness(typed: DataFrame) -> DataFrame:
    """Report the delay and the counts of rows, new trip keys and resent trip keys per file month and pickup month."""
    key_counts = (
        drop_null_rows(typed, TRIP_KEY).groupBy(*TRIP_KEY, "file_month").count()
    )
    is_new = col("file_month") == F.min("file_month").over(
        Window.partitionBy(*TRIP_KEY)
    )
    return (
        key_counts.withColumns({"is_new": is_new, "pickup_month": month_start(PICKUP)})
        .groupBy("file_month", "pickup_month")
        .agg(
            months_between(month_start("file_month"), "pickup_month")
            .cast("int")
            .alias("months_late"),
            F.sum("count").alias("row_count"),
            count_if("is_new").alias("new_keys"),
            count_if(~col("is_new")).alias("resent_keys"),
            count_distinct(to_date(PICKUP)).alias("dates_touched"),
        )
    )


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trip keys: exact copies, conflicting versions, and valid trips lost to an invalid duplicate."""
    return audit_duplicate_keys(views.raw_trips(spark, data_dir))


def trip_sk_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report surrogate keys shared by multiple fact rows because the hash excludes the location ids."""
    return find_trip_sk_collisions(views.trips(spark, data_dir))


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location ids that produce null keys in the fact table, and why they are missing from the dimension."""
    raw_zones = views.raw_zones(spark, data_dir)
    return find_unmatched_locations(
        views.trips(spark, data_dir), views.read_zones(spark, data_dir), raw_zones
    )


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving trips per monthly file, showing how far back each load must reprocess stored dates."""
    return measure_lateness(
        views.read_typed_trips(spark, data_dir, keep=["file_month"])
    )
