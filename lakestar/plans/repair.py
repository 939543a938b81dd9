"""Late-arriving dimensions: backfill fact keys for zones added to the lookup after their trips were loaded."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from lakestar.operators.lookup import broadcast_if_small, look_up
from lakestar.operators.rules import any_of
from lakestar.plans import views
from lakestar.plans.dimensions import merge_release
from lakestar.plans.gold import ROLES, read_fact, to_fact
from lakestar.plans.lake import Lake
from lakestar.plans.merge import REPLACE, KeyedTable
from lakestar.sources.files import read_input
from lakestar.sources.replay import split_by_date
from lakestar.sources.scratch import TemporarySteps, materialize_with_metrics
from lakestar.specs import LOCATIONS


def apply_releases(lake: Lake, releases: Iterable[tuple[DataFrame, date]]) -> None:
    """Upsert dated raw lookup releases into the location dimension, then repair the fact table if it exists.

    Each location takes its attributes from the latest release that contains it. Locations in no release are unchanged.
    """
    lake.require_mergeable()
    current_table = lake.table("gold/dim_location_current")
    dimension = lake.dim_location
    for release in releases:
        merge_release(current_table, *release)
    locations = current_table.read().select("location_sk", *LOCATIONS.names)
    if dimension.exists():
        locations = locations.unionByName(
            dimension.read().join(locations, "location_id", "left_anti")
        )
    dimension.overwrite(locations, dimension.properties())
    if lake.fact_trip.exists():
        repair_location_keys(lake.fact_trip, dimension.read())


def repair_location_keys(fact: KeyedTable, dimension: DataFrame) -> None:
    """Backfill null location keys in the fact table that the dimension can now resolve.

    Only rows that gain a key are written. Existing keys are never changed.
    """
    location_keys = broadcast_if_small(dimension.select("location_id", "location_sk"))
    joined = unresolved = fact.read().filter(
        any_of(f"{role}_location_sk IS NULL" for role in ROLES)
    )
    for role in ROLES:
        joined = look_up(
            joined,
            location_keys,
            f"{role}_location_id",
            "location_id",
            {"location_sk": f"{role}_found"},
        )
    repairable = joined.filter(
        any_of(
            f"{role}_location_sk IS NULL AND {role}_found IS NOT NULL" for role in ROLES
        )
    )
    filled_keys = {
        f"{role}_location_sk": coalesce(f"{role}_location_sk", f"{role}_found")
        for role in ROLES
    }
    with TemporarySteps(fact.spark):
        repaired, metrics = materialize_with_metrics(
            repairable.withColumns(filled_keys), rows=count("*")
        )
        if metrics["rows"]:
            fact.merge(
                repaired.select(*unresolved.columns, lit(REPLACE).alias("change")),
                may_insert=False,
            )


def fact_location_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table against the first lookup release, repair it with the later releases, and return it."""
    lake = Lake(spark)
    releases = split_by_date(
        read_input(spark, data_dir, "zone_releases"), "release_date"
    )
    apply_releases(lake, releases[:1])
    lake.fact_trip.overwrite(
        to_fact(views.trips(spark, data_dir), lake.dim_location.read())
    )
    apply_releases(lake, releases[1:])
    return read_fact(lake)
