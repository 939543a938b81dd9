"""Gold layer: a star schema with a trip fact table and a role-playing location dimension (pickup and dropoff)."""

from collections.abc import Callable
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession

from lakestar.functions.keys import surrogate_key
from lakestar.operators.audit import drop_audit
from lakestar.operators.dedup import keep_least
from lakestar.operators.lookup import broadcast_if_small, look_up
from lakestar.plans.lake import Lake
from lakestar.plans.merge import KeyedTable
from lakestar.plans.silver import write_silver_locations, write_silver_trips
from lakestar.session import run_concurrently, splits_of_at_most
from lakestar.sources.scratch import TemporarySteps, materialize
from lakestar.sources.tables import SORTED_SPLIT_BYTES, Backlog, Table
from lakestar.specs import DROPOFF, LOCATIONS, PICKUP, ROUTE, ZONE_ATTRIBUTES

ROLES = ("pu", "do")

# Columns hashed into trip_sk. Locations are excluded, so it is not unique: never join or deduplicate on it.
TRIP_SK_COLUMNS = ("vendor_id", PICKUP, DROPOFF)


def trip_sk() -> Column:
    """Return the trip surrogate key column."""
    return surrogate_key(*TRIP_SK_COLUMNS).alias("trip_sk")


def location_sk() -> Column:
    """Return the location surrogate key column. It uses only the id, so facts still resolve after a zone is renamed."""
    return surrogate_key("location_id").alias("location_sk")


def to_dimension(locations_df: DataFrame) -> DataFrame:
    """Convert silver locations to dimension rows, deduplicating again because a duplicate id would fan out trips."""
    return keep_least(drop_audit(locations_df), LOCATIONS.key).select(
        location_sk(), *LOCATIONS.names
    )


def to_fact(trips_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Convert silver trips to fact rows, resolving each location id to its surrogate key (null if unmatched).

    The ids are kept as the last columns. Merges and repairs need them, because null keys cannot distinguish trips.
    """
    keys_df = broadcast_if_small(dimension_df.select("location_id", "location_sk"))
    id_to_sk_column = {f"{role}_location_id": f"{role}_location_sk" for role in ROLES}
    fact_df = drop_audit(trips_df)
    columns = [id_to_sk_column.get(name, name) for name in fact_df.columns]
    for foreign_key, sk_column in id_to_sk_column.items():
        fact_df = look_up(
            fact_df, keys_df, foreign_key, "location_id", {"location_sk": sk_column}
        )
    return fact_df.select(trip_sk(), *columns, *ROUTE)


def read_fact(lake: Lake) -> DataFrame:
    """Read the fact table for reporting, without the location ids."""
    return lake.fact_trip.read().drop(*ROUTE)


def build_star_view(fact_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Denormalize the fact rows, replacing the pickup and dropoff surrogate keys with their zone attributes."""
    zones_df = broadcast_if_small(dimension_df.select("location_sk", *ZONE_ATTRIBUTES))
    view_df = fact_df.select(
        "trip_sk",
        *TRIP_SK_COLUMNS,
        "trip_distance",
        "total_amount",
        "pu_location_sk",
        "do_location_sk",
    )
    for role in ROLES:
        aliases = {name: f"{role}_{name}" for name in ZONE_ATTRIBUTES}
        view_df = look_up(
            view_df, zones_df, f"{role}_location_sk", "location_sk", aliases
        ).drop(f"{role}_location_sk")
    return view_df


def to_clustered_fact(lake: Lake, trips_df: DataFrame) -> DataFrame:
    """Convert silver trips to clustered fact rows. Any shuffle runs before the hash keys triple the row size."""
    return to_fact(lake.fact_trip.cluster(trips_df), lake.dim_location.read())


def build_fact_from_silver(lake: Lake) -> DataFrame:
    """Build clustered fact rows from the silver trip table, skipping the shuffle if it is already date-partitioned."""
    trips_df = lake.silver_trips.read()
    return (
        to_fact(trips_df, lake.dim_location.read())
        if lake.silver_trips.partition_by
        else to_clustered_fact(lake, trips_df)
    )


def build_dim_location(lake: Lake, run_id: str | None = None) -> None:
    """Overwrite the dimension from the stored silver locations."""
    lake.dim_location.overwrite(
        to_dimension(lake.silver_locations.read()), properties={"run_id": run_id}
    )


def build_fact_trip(lake: Lake, run_id: str | None = None) -> None:
    """Overwrite the fact table from the stored silver trips and dimension, inheriting silver's load progress."""
    fact_df = build_fact_from_silver(lake)
    properties = {**lake.silver_trips.properties(), "run_id": run_id, "patches": []}
    lake.fact_trip.overwrite(
        fact_df.drop(*ROUTE) if lake.layer_format else fact_df,
        properties,
        clustered=True,
    )


def get_stale_trip_tables(lake: Lake, change_log: Table) -> list[KeyedTable]:
    """Return the existing trip tables (silver and fact) that have not consumed the latest ``change_log`` version."""
    tables = (lake.silver_trips, lake.fact_trip)
    return [
        table
        for table in tables
        if table.exists() and change_log.taken_by(table) < change_log.manifest().version
    ]


def to_target_layout(table: KeyedTable, lake: Lake, trips_df: DataFrame) -> DataFrame:
    """Convert silver rows to the schema of ``table``, which is either the silver trip table or the fact table."""
    return (
        to_fact(trips_df, lake.dim_location.read())
        if table is lake.fact_trip
        else trips_df
    )


def merge_into_trip_tables(
    lake: Lake,
    change_log: Table,
    get_changes: Callable[[Backlog], DataFrame],
    may_insert: bool = True,
) -> None:
    """Merge pending changes from ``change_log`` into the silver trip and fact tables.

    Both tables share one change set unless an interrupted run left them at different log versions. With ``may_insert``,
    changes must be clustered like the log, so tables with the same partitioning can append them without a shuffle.
    """

    def merge_changes(
        table: KeyedTable, changes_df: DataFrame, backlog: Backlog
    ) -> None:
        is_clustered = table.partition_by == change_log.partition_by
        table.merge(
            to_target_layout(table, lake, changes_df),
            backlog.receipt,
            may_insert,
            is_clustered,
        )

    stale_tables = get_stale_trip_tables(lake, change_log)
    for tables in [
        list(group) for _, group in groupby(stale_tables, change_log.taken_by)
    ]:
        backlog = change_log.backlog_of(tables[0])
        with TemporarySteps(lake.spark), splits_of_at_most(
            lake.spark, SORTED_SPLIT_BYTES
        ):
            changes_df = (
                materialize(get_changes(backlog))
                if may_insert or len(tables) > 1
                else get_changes(backlog)
            )
            run_concurrently(
                lake.spark,
                *(
                    partial(merge_changes, table, changes_df, backlog)
                    for table in tables
                ),
            )


def write_dimension(lake: Lake, data_dir: str) -> None:
    """Write the silver locations from ``data_dir``, then build the location dimension from them."""
    write_silver_locations(lake, data_dir)
    build_dim_location(lake)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from silver, and return it."""
    lake = Lake(spark)
    write_dimension(lake, data_dir)
    return lake.dim_location.read()


def fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table from silver trips and the dimension, and return it."""
    lake = Lake(spark)
    run_concurrently(
        spark,
        lambda: write_silver_trips(lake, data_dir),
        lambda: write_dimension(lake, data_dir),
    )
    build_fact_trip(lake)
    return read_fact(lake)
