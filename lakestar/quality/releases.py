"""Changes in each release of the zone lookup and their impact on historical trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from lakestar.functions.changes import describe_change
from lakestar.functions.numbers import sum_or_zero
from lakestar.plans import views
from lakestar.plans.dimensions import build_zone_history
from lakestar.sources.files import read_input
from lakestar.specs import ZONE_ATTRIBUTES


def list_zone_changes(zone_history: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row per location inserted, updated or deleted by each release in ``zone_history``.

    ``earlier_trip_ends`` counts the location's pickups and dropoffs for trips dated before the release. These get
    different zone attributes, or none, once the dimension is rebuilt from that release.
    """

    def boundary_struct(date_col: str, is_start: bool) -> Column:
        return struct(col(date_col).alias("release_date"), lit(is_start).alias("opens"))

    attributes = struct(*ZONE_ATTRIBUTES)
    is_start = col("opens")
    changes = (
        zone_history.select(
            "*",
            inline(
                array(
                    boundary_struct("valid_from", True),
                    boundary_struct("valid_to", False),
                )
            ),
        )
        .filter(isnotnull("release_date"))
        .groupBy("release_date", "location_id")
        .agg(
            F.max(when(~is_start, attributes)).alias("old"),
            F.max(when(is_start, attributes)).alias("new"),
        )
        .select(
            "release_date",
            "location_id",
            *describe_change(col("old"), col("new"), ZONE_ATTRIBUTES)
        )
    )
    daily_counts = (
        views.explode_trip_ends(trips, "trip_date")
        .groupBy("location_id", "trip_date")
        .count()
    )
    prior_count = sum_or_zero(
        when(col("trip_date") < col("release_date"), col("count"))
    )
    return (
        changes.join(daily_counts, "location_id", "left")
        .groupBy(*changes.columns)
        .agg(prior_count.alias("earlier_trip_ends"))
    )


def zone_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the zones each lookup release inserts, updates or deletes, and the impact on earlier trips."""
    zone_history = build_zone_history(read_input(spark, data_dir, "zone_releases"))
    return list_zone_changes(zone_history, views.trips(spark, data_dir))
