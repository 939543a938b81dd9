"""Silver layer: typed, deduplicated and validated rows with defaults and derived columns.

Deduplication runs before validation. A reversal has negative amounts, so it sorts first among its trip's rows and is
the one kept. It then fails validation, which removes the canceled trip from the table.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import to_date

from lakestar.functions.times import minutes_between
from lakestar.operators.audit import AUDIT_COLUMNS
from lakestar.operators.dedup import keep_least, split_duplicate_candidates
from lakestar.operators.rules import apply_rules, fill_defaults, is_valid_row
from lakestar.operators.schema import enforce_schema
from lakestar.plans.bronze import (
    read_input_as_bronze,
    load_bronze_locations,
    load_bronze_trips,
    stage_lookup,
)
from lakestar.plans.lake import Lake
from lakestar.plans.merge import label_changes
from lakestar.session import run_concurrently
from lakestar.sources.files import input_path
from lakestar.sources.tables import Table
from lakestar.specs import (
    DROPOFF,
    LOCATIONS,
    PICKUP,
    TRIP_KEY,
    TRIPS,
    ZONE_ATTRIBUTES,
    TableSpec,
)

LEADING_COLUMNS = ("vendor_id", "trip_date", PICKUP, DROPOFF, "trip_duration")


def with_trip_date(trips: DataFrame) -> DataFrame:
    """Add ``trip_date``, the pickup date, which is the same for all rows that share a trip key."""
    return trips.withColumn("trip_date", to_date(PICKUP))


def to_silver_trips(deduped: DataFrame) -> DataFrame:
    """Apply the silver rules and derived columns to typed, deduplicated trips. Extra columns are passed through."""
    return _with_derived_columns(apply_rules(deduped, TRIPS))


def to_trip_changes(deduped: DataFrame, is_new: Column) -> DataFrame:
    """Convert typed, deduplicated trips to silver change records. An invalid row deletes its trip."""
    return _with_derived_columns(
        fill_defaults(
            label_changes(deduped, is_valid_row(TRIPS), is_new), TRIPS.defaults
        )
    )


def cluster_for_table(table: Table | None, typed: DataFrame) -> DataFrame:
    """Recluster typed rows by trip date after a shuffle, if ``table`` is partitioned."""
    return (
        table.cluster(with_trip_date(typed)).select(*typed.columns)
        if table and table.partition_by
        else typed
    )


def clean_trips(
    raw: DataFrame,
    keep: Sequence[str] = (),
    optional: Collection[str] = (),
    source: Table | None = None,
) -> DataFrame:
    """Convert raw or bronze trips to silver. For large inputs, only duplicate candidates are sorted and shuffled.

    ``keep`` lists columns to pass through, and ``optional`` lists trip columns that may be missing from the input. If
    ``source``, the table the rows were read from, is given, the result is clustered the same way.
    """
    typed = enforce_schema(raw, TRIPS.fields, keep, optional)
    unique, deduped = split_duplicate_candidates(
        typed, TRIP_KEY, raw.count(), lambda df: keep_least(df, TRIP_KEY)
    )
    return to_silver_trips(unique.unionByName(cluster_for_table(source, deduped)))


def clean_locations(
    raw: DataFrame,
    keep: Sequence[str] = (),
    per: Sequence[str] = (),
    spec: TableSpec = LOCATIONS,
) -> DataFrame:
    """Convert the raw or bronze lookup to silver, keeping each id's first row in sort order if it is complete.

    Empty strings count as null. ``per`` lists columns that identify lookup releases, each cleaned independently.
    """
    typed = enforce_schema(raw, spec.fields, [*per, *keep]).replace(
        "", None, list(ZONE_ATTRIBUTES)
    )
    return apply_rules(keep_least(typed, [*per, *spec.key]), spec)


def build_silver_trips(lake: Lake, run_id: str | None = None) -> None:
    """Rebuild the silver trip table from the stored bronze table."""
    bronze = lake.bronze_trips
    silver = lake.silver_trips
    properties = {
        "run_id": run_id,
        "history_id": bronze.properties().get("history_id"),
        **bronze.receipt(),
    }
    same_partitioning = (
        not lake.layer_format and bronze.manifest().partition_by == silver.partition_by
    )
    trips = clean_trips(
        bronze.read(), keep=AUDIT_COLUMNS, source=bronze if same_partitioning else None
    )
    silver.overwrite(trips, properties=properties, clustered=same_partitioning)


def build_silver_locations(lake: Lake, run_id: str | None = None) -> None:
    """Rebuild the silver location table from the stored bronze table."""
    locations = clean_locations(lake.bronze_locations.read(), keep=AUDIT_COLUMNS)
    lake.silver_locations.overwrite(locations, properties={"run_id": run_id})


def write_silver_trips(lake: Lake, data_dir: str) -> None:
    """Write the silver trip table directly from ``data_dir``, without storing a bronze copy."""
    lake.silver_trips.overwrite(
        clean_trips(
            read_input_as_bronze(lake.spark, data_dir, "raw_trips"), AUDIT_COLUMNS
        )
    )


def write_silver_locations(lake: Lake, data_dir: str) -> None:
    """Write the silver location table directly from ``data_dir``, without storing a bronze copy."""
    lake.silver_locations.overwrite(
        clean_locations(
            read_input_as_bronze(lake.spark, data_dir, "raw_zones"), AUDIT_COLUMNS
        )
    )


def write_silver_tables(lake: Lake, data_dir: str) -> None:
    """Write both silver tables from ``data_dir`` concurrently."""
    run_concurrently(
        lake.spark,
        lambda: write_silver_trips(lake, data_dir),
        lambda: write_silver_locations(lake, data_dir),
    )


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver trip table from bronze, and return it: one valid, typed row per trip."""
    lake = Lake(spark)
    load_bronze_trips(lake, input_path(data_dir, "raw_trips"))
    build_silver_trips(lake)
    return lake.silver_trips.read()


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver location table from bronze, and return it: one complete row per location."""
    lake = Lake(spark)
    load_bronze_locations(lake, stage_lookup(spark, data_dir))
    build_silver_locations(lake)
    return lake.silver_locations.read()


def _with_derived_columns(trips: DataFrame) -> DataFrame:
    derived = with_trip_date(trips).withColumn(
        "trip_duration", minutes_between(PICKUP, DROPOFF)
    )
    return derived.select(
        *LEADING_COLUMNS,
        *(name for name in trips.columns if name not in LEADING_COLUMNS)
    )
