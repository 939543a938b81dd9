"""Location dimension variants: SCD Type 1, SCD Type 2, and with inferred members."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from lakestar.plans import views
from lakestar.plans.gold import location_sk
from lakestar.plans.lake import Lake
from lakestar.plans.silver import clean_locations
from lakestar.sources.files import read_input
from lakestar.sources.replay import split_by_date
from lakestar.sources.tables import Table
from lakestar.specs import LOCATIONS, UNKNOWN, ZONE_ATTRIBUTES

# service_zone is not required here, so nulls are filled with its default.
LENIENT_LOCATIONS = replace(LOCATIONS, required=("location_id", "borough", "zone"))


def merge_release(dimension: Table, lookup_df: DataFrame, release_date: date) -> None:
    """Upsert one raw lookup release into the stored dimension (SCD Type 1).

    Each id takes its attributes from the latest release with a valid row for it. Ids are only soft-deleted (marked
    inactive), so existing facts still resolve. Releases can be replayed or merged out of order.
    """
    records_df = clean_locations(lookup_df).withColumns(
        dict.fromkeys(("first_release", "last_release"), lit(release_date))
    )
    if dimension.exists():
        records_df = records_df.unionByName(
            dimension.read().select(*records_df.columns)
        )
    latest_release = max(
        release_date.isoformat(), dimension.properties().get("latest_release", "")
    )
    members_df = records_df.groupBy("location_id").agg(
        F.max(struct("last_release", *ZONE_ATTRIBUTES)).alias("latest"),
        F.min("first_release").alias("first_release"),
    )
    merged_df = members_df.select(
        location_sk(),
        "location_id",
        *(f"latest.{name}" for name in ZONE_ATTRIBUTES),
        "first_release",
        "latest.last_release",
        (col("latest.last_release") == date.fromisoformat(latest_release)).alias(
            "is_active"
        ),
    )
    dimension.overwrite(merged_df, properties={"latest_release": latest_release})


def build_zone_history(releases_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 zone history from raw releases.

    Each row covers consecutive releases in which an id's attributes are unchanged. ``valid_to`` is exclusive.
    """
    next_release = lead("release_date").over(Window.orderBy("release_date"))
    release_dates_df = (
        releases_df.select("release_date")
        .distinct()
        .withColumn("next_release", next_release)
    )
    valid_df = clean_locations(releases_df, per=["release_date"]).join(
        release_dates_df, "release_date"
    )
    version_window = Window.partitionBy(*LOCATIONS.names).orderBy("release_date")
    is_version_start = (
        ~lag("next_release").over(version_window).eqNullSafe(col("release_date"))
    )
    dated_df = valid_df.withColumn(
        "valid_from",
        F.max(when(is_version_start, col("release_date"))).over(version_window),
    )
    versions_df = dated_df.groupBy(*LOCATIONS.names, "valid_from").agg(
        max_by("next_release", "release_date").alias("valid_to")
    )
    return versions_df.select(
        location_sk(), "*", isnull("valid_to").alias("is_current")
    )


def build_dimension_with_inferred_members(
    lookup_df: DataFrame, trips_df: DataFrame
) -> DataFrame:
    """Return the valid lookup rows, plus an inferred ``Unknown`` member for each unmatched id referenced by a trip."""
    usage_df = (
        views.explode_trip_ends(trips_df)
        .groupBy("location_id")
        .agg(count("*").alias("trip_ends"))
    )
    members_df = clean_locations(lookup_df, spec=LENIENT_LOCATIONS).join(
        usage_df, "location_id", "full"
    )
    flagged_df = members_df.select(
        location_sk(),
        *LOCATIONS.names,
        isnull("zone").alias("is_inferred"),
        "trip_ends",
    )
    return flagged_df.fillna(
        {"trip_ends": 0, **dict.fromkeys(ZONE_ATTRIBUTES, UNKNOWN)}
    )


def dim_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lookup releases, oldest first, into an empty dimension, and return it."""
    dimension = Lake(spark).table("gold/dim_location_current")
    for lookup_df, release_date in split_by_date(
        read_input(spark, data_dir, "zone_releases"), "release_date"
    ):
        merge_release(dimension, lookup_df, release_date)
    return dimension.read()


def dim_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 dimension, with every version of each zone and its effective dates."""
    history = Lake(spark).table("gold/dim_location_history")
    history.overwrite(build_zone_history(read_input(spark, data_dir, "zone_releases")))
    return history.read()


def dim_location_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a dimension with a member for every pickup and dropoff location."""
    dimension = Lake(spark).table("gold/dim_location_complete")
    dimension.overwrite(
        build_dimension_with_inferred_members(
            views.raw_zones(spark, data_dir), views.trips(spark, data_dir)
        )
    )
    return dimension.read()
