"""Full refresh: load trips and locations from raw to silver concurrently, then build gold.

A failed stage raises, leaves its table unchanged and prevents downstream stages from starting. Each table records the
``run_id`` that wrote it. To resume an interrupted run, rerun it with the same id: completed stages are skipped.
Without an id, every stage runs. Reusing an id with different input paths raises an error.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from lakestar.functions.numbers import round_to_cents, finite_or_null, sum_or_zero
from lakestar.plans.bronze import (
    read_input_as_bronze,
    load_bronze_locations,
    load_bronze_trips,
    stage_lookup,
)
from lakestar.plans.gold import (
    build_dim_location,
    build_fact_trip,
    read_fact,
    build_star_view,
)
from lakestar.plans.lake import Lake
from lakestar.plans.silver import (
    build_silver_locations,
    build_silver_trips,
    write_silver_tables,
    with_trip_date,
)
from lakestar.session import run_concurrently
from lakestar.sources.exports import export
from lakestar.sources.files import input_path
from lakestar.sources.tables import Table
from lakestar.specs import ZONE_ATTRIBUTES

TABLE_NAMES = (
    "bronze_trips",
    "bronze_locations",
    "silver_trips",
    "silver_locations",
    "dim_location",
    "fact_trip",
)


def run_trips(
    lake: Lake, trips_path: str, run_id: str | None = None, file_format: str = "parquet"
) -> None:
    """Load the trip files into bronze, then build the silver trip table."""
    if _needs_refresh(lake.bronze_trips, run_id, trips_path):
        load_bronze_trips(lake, trips_path, run_id, file_format)
    if _needs_refresh(lake.silver_trips, run_id):
        build_silver_trips(lake, run_id)


def run_locations(lake: Lake, lookup_path: str, run_id: str | None = None) -> None:
    """Load the lookup CSV into bronze, then build the silver location table."""
    if _needs_refresh(lake.bronze_locations, run_id, lookup_path):
        load_bronze_locations(lake, lookup_path, run_id)
    if _needs_refresh(lake.silver_locations, run_id):
        build_silver_locations(lake, run_id)


def run_gold(lake: Lake, run_id: str | None = None) -> None:
    """Build the dimension and then the fact table from the two stored silver tables."""
    if _needs_refresh(lake.dim_location, run_id):
        build_dim_location(lake, run_id)
    if _needs_refresh(lake.fact_trip, run_id):
        build_fact_trip(lake, run_id)


def run_all(
    lake: Lake,
    trips_path: str,
    lookup_path: str,
    run_id: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Rebuild all six tables. Gold starts only after the trip and location pipelines have both succeeded."""
    run_concurrently(
        lake.spark,
        lambda: run_trips(lake, trips_path, run_id, file_format),
        lambda: run_locations(lake, lookup_path, run_id),
    )
    run_gold(lake, run_id)


def run_from_bronze(lake: Lake, run_id: str | None = None) -> None:
    """Rebuild silver and gold from the existing bronze tables, which may have been written externally."""
    run_concurrently(
        lake.spark,
        lambda: build_silver_trips(lake, run_id),
        lambda: build_silver_locations(lake, run_id),
    )
    build_dim_location(lake, run_id)
    build_fact_trip(lake, run_id)


def build_trip_flow_report(lake: Lake) -> DataFrame:
    """Report bronze and silver row counts, plus total silver minutes and tips, per pickup date."""
    bronze = with_trip_date(lake.bronze_trips.read()).select(
        "trip_date", lit(False).alias("in_silver")
    )
    silver = lake.silver_trips.read().select(
        "trip_date", lit(True).alias("in_silver"), "trip_duration", "tip_amount"
    )
    return (
        bronze.unionByName(silver, allowMissingColumns=True)
        .groupBy("trip_date")
        .agg(
            count_if(~col("in_silver")).alias("bronze_rows"),
            count_if("in_silver").alias("silver_rows"),
            sum_or_zero("trip_duration").alias("silver_minutes"),
            round_to_cents(sum_or_zero("tip_amount")).alias("silver_tips"),
        )
    )


def build_location_flow_report(lake: Lake) -> DataFrame:
    """Report each bronze location id's row count, whether it reached silver, and its silver attributes."""
    location_ids = lake.bronze_locations.read().select(
        col("locationid").alias("location_id")
    )
    bronze_counts = location_ids.groupBy("location_id").agg(
        count("*").alias("bronze_rows")
    )
    joined = bronze_counts.join(lake.silver_locations.read(), "location_id", "left")
    return joined.select(
        "location_id",
        "bronze_rows",
        isnotnull("zone").alias("in_silver"),
        *ZONE_ATTRIBUTES,
    )


def compute_control_totals(lake: Lake) -> DataFrame:
    """Return row counts for all six tables and, for trip tables, the sum of finite ``total_amount`` values."""

    def compute_table_totals(name: str) -> DataFrame:
        df = getattr(lake, name).read()
        has_amounts = "total_amount" in df.columns
        amount = (
            round_to_cents(sum_or_zero(finite_or_null("total_amount")))
            if has_amounts
            else lit(None).cast("double")
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            amount.alias("total_amount"),
        )

    return reduce(DataFrame.unionByName, map(compute_table_totals, TABLE_NAMES))


def trips_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip pipeline and return a daily summary of its bronze and silver tables."""
    lake = Lake(spark)
    run_trips(lake, input_path(data_dir, "raw_trips"))
    return build_trip_flow_report(lake)


def locations_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the location pipeline and report the outcome for each location id."""
    lake = Lake(spark)
    run_locations(lake, stage_lookup(spark, data_dir))
    return build_location_flow_report(lake)


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both gold tables from silver and return them joined as a denormalized trip view."""
    lake = Lake(spark)
    write_silver_tables(lake, data_dir)
    run_gold(lake)
    return build_star_view(lake.fact_trip.read(), lake.dim_location.read())


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six tables from the raw trips and the lookup CSV, and return the fact table."""
    lake = Lake(spark)
    run_all(lake, input_path(data_dir, "raw_trips"), stage_lookup(spark, data_dir))
    return read_fact(lake)


def layer_format_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both bronze tables as plain ORC, build silver and gold in that format, and return the fact table."""
    lake = Lake(spark, layer_format="orc")
    for name, table in (
        ("raw_trips", lake.bronze_trips),
        ("raw_zones", lake.bronze_locations),
    ):
        export(
            read_input_as_bronze(spark, data_dir, name), table.path, lake.layer_format
        )
    run_from_bronze(lake)
    return spark.read.load(lake.fact_trip.path, lake.layer_format)


def _needs_refresh(table: Table, run_id: str | None, source: str | None = None) -> bool:
    properties = table.properties()
    if run_id is None or properties.get("run_id") != run_id:
        return True
    if properties.get("source") != source:
        raise ValueError(
            f"the run {run_id!r} has loaded {properties.get('source')}; give another id to load {source}"
        )
    return False
