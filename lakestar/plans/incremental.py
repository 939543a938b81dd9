"""Incremental file loads and rollbacks that produce the same result as a full rebuild.

Bronze holds the full history of ingested rows. Silver alone is not enough: it omits invalid rows that suppress their
duplicates, and its defaults mask the nulls that determine deduplication order. A new file is deduplicated only against
earlier rows with the same trip keys, and corrections always take precedence.

Bronze is written first, then the silver and fact tables are synced with it. If a run is interrupted, the next load,
rollback or sync completes it.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit

from lakestar.operators.audit import AUDIT_COLUMNS, drop_audit
from lakestar.operators.dedup import keep_least, split_duplicate_candidates
from lakestar.operators.rules import drop_null_rows
from lakestar.operators.schema import (
    enforce_schema,
    column_difference,
    parse_string_columns,
    cast_to_stored_types,
)
from lakestar.operators.sieve import anti_join_keys
from lakestar.plans.bronze import (
    load_bronze_trips,
    overwrite_bronze_trips,
    to_bronze_trips,
)
from lakestar.plans.corrections import (
    to_corrected_trips,
    get_ledger_table,
    merge_corrections,
)
from lakestar.plans.gold import (
    build_fact_trip,
    to_target_layout,
    get_stale_trip_tables,
    merge_into_trip_tables,
    read_fact,
    write_dimension,
)
from lakestar.plans.lake import Lake
from lakestar.plans.merge import with_earlier_key_matches
from lakestar.plans.silver import (
    build_silver_trips,
    clean_trips,
    cluster_for_table,
    to_trip_changes,
)
from lakestar.sources.files import input_path, read_input
from lakestar.sources.replay import split_by_date
from lakestar.sources.tables import Backlog
from lakestar.specs import LEGACY_OPTIONAL_COLUMNS, TRIP_KEY, TRIPS


def list_loaded_files(lake: Lake) -> list[str]:
    """Return the names of the files loaded into bronze, in load order."""
    return lake.bronze_trips.properties().get("files", [])


def load_trip_file(
    lake: Lake,
    file_name: str,
    raw_df: DataFrame,
    optional_columns: Collection[str] = (),
) -> None:
    """Merge a file's raw rows into bronze and silver, and into the fact table if the dimension exists.

    A ``file_name`` that is already loaded is skipped. ``optional_columns`` may be missing from a legacy schema; any
    other missing column raises an error before anything is written.
    """
    lake.require_mergeable()
    enforce_schema(raw_df, TRIPS.fields, optional=optional_columns)
    bronze = lake.bronze_trips
    if not bronze.exists():
        if lake.silver_trips.exists() or lake.fact_trip.exists():
            raise ValueError(
                f"{lake.base_folder} lacks the bronze rows that its trips were built from"
            )
        missing_fields = [
            field
            for field in TRIPS.fields
            if column_difference([field.source], raw_df.columns)
        ]
        null_columns = {
            field.source: lit(None).cast(field.type) for field in missing_fields
        }
        overwrite_bronze_trips(lake, raw_df.withColumns(null_columns), file_name)
    elif file_name not in list_loaded_files(lake):
        incoming_df = cast_to_stored_types(
            to_bronze_trips(
                lake, parse_string_columns(raw_df, TRIPS.fields), file_name
            ),
            bronze.read([]).schema,
        )
        bronze.append(
            bronze.cluster_scan(incoming_df),
            {"files": [*list_loaded_files(lake), file_name]},
            evolve=True,
            clustered=True,
        )
    sync_trip_tables(lake)


def load_monthly_files(lake: Lake, raw_df: DataFrame) -> None:
    """Load each ``file_month`` in ``raw_df`` that has not been loaded yet, oldest first."""
    for month_df, month in split_by_date(raw_df, "file_month"):
        load_trip_file(lake, month.isoformat(), month_df)


def roll_back_trip_file(
    lake: Lake, file_name: str, file_predicate: Column | None = None
) -> None:
    """Delete a file's rows from bronze, and rebuild the affected dates in the silver and fact tables.

    This restores any trips that those rows replaced or suppressed. Rows are matched by ``file_predicate`` if given,
    otherwise by ``file_name``. If none match, nothing is rolled back. The file can be reloaded afterwards.
    """
    lake.require_mergeable()
    sync_trip_tables(lake)
    bronze = lake.bronze_trips
    if (
        len(
            {
                table.partition_by
                for table in (bronze, lake.silver_trips, lake.fact_trip)
                if table.exists()
            }
        )
        > 1
    ):
        raise ValueError(
            f"only some trip tables of {lake.base_folder} are by date; refresh all of them alike"
        )
    should_delete = (
        col("_data_source") == file_name if file_predicate is None else file_predicate
    ).eqNullSafe(True)
    if dates := bronze.partitions_of(bronze.read().filter(should_delete)):
        properties = {
            "files": [
                loaded_file
                for loaded_file in list_loaded_files(lake)
                if loaded_file != file_name
            ],
            "reopened_dates": sorted(dates),
            "reopened_at": bronze.manifest().version + 1,
        }
        bronze.replace_partitions(
            bronze.read(dates).filter(~should_delete), dates, properties, clustered=True
        )
        sync_trip_tables(lake)


def sync_trip_tables(lake: Lake) -> None:
    """Sync the silver and fact tables with bronze and the correction ledger, skipping tables that are up to date."""
    history_id = lake.bronze_trips.properties().get("history_id")
    if lake.silver_trips.properties().get("history_id") != history_id:
        build_silver_trips(lake)
    if (
        lake.dim_location.exists()
        and lake.fact_trip.properties().get("history_id") != history_id
    ):
        build_fact_trip(lake)
    merge_corrections(lake)
    _rebuild_invalidated_dates(lake)
    merge_into_trip_tables(
        lake, lake.bronze_trips, lambda backlog: _get_pending_changes(lake, backlog)
    )


def fact_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table one monthly file at a time, including late-arriving and resent rows, and return it."""
    lake = Lake(spark, by_date=True)
    write_dimension(lake, data_dir)
    load_monthly_files(lake, read_input(spark, data_dir, "raw_trips"))
    return read_fact(lake)


def legacy_trips_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the legacy-schema month into a stored silver trip table, and return that table."""
    lake = Lake(spark)
    load_bronze_trips(lake, input_path(data_dir, "raw_trips"))
    build_silver_trips(lake)
    load_trip_file(
        lake,
        "legacy_trips",
        read_input(spark, data_dir, "legacy_trips"),
        LEGACY_OPTIONAL_COLUMNS,
    )
    return drop_audit(lake.silver_trips.read())


def _get_pending_changes(lake: Lake, backlog: Backlog) -> DataFrame:
    """Return changes for trips where a pending bronze row sorts first in deduplication. Ties keep the earlier row."""

    def to_typed_trips(df: DataFrame) -> DataFrame:
        return drop_null_rows(enforce_schema(df, TRIPS.fields, AUDIT_COLUMNS), TRIP_KEY)

    candidates_df = with_earlier_key_matches(
        lake.bronze_trips, backlog, to_typed_trips, TRIP_KEY
    )
    flagged_df = candidates_df.select(
        *TRIPS.names, (~col("is_earlier")).alias("is_due"), *AUDIT_COLUMNS
    )
    deduplicate = partial(
        keep_least, key=TRIP_KEY, measures=[bool_and("is_due").alias("is_new")]
    )
    unique_df, deduplicated_df = split_duplicate_candidates(
        flagged_df, TRIP_KEY, backlog.rows.count(), deduplicate
    )
    resolved_df = unique_df.withColumn("is_new", col("is_due")).unionByName(
        cluster_for_table(lake.bronze_trips, deduplicated_df)
    )
    return to_trip_changes(
        _exclude_corrected_trips(lake, resolved_df.filter("is_due")), col("is_new")
    ).drop("is_due", "is_new")


def _rebuild_invalidated_dates(lake: Lake) -> None:
    bronze = lake.bronze_trips
    ledger = get_ledger_table(lake)
    for table in get_stale_trip_tables(lake, bronze):
        if bronze.taken_by(table) < bronze.properties().get("reopened_at", 0):
            backlog = bronze.backlog_of(table)
            dates = backlog.partitions.union(bronze.properties()["reopened_dates"])
            trips_df = _exclude_corrected_trips(
                lake, clean_trips(bronze.read(dates), AUDIT_COLUMNS, source=bronze)
            )
            if ledger.exists():
                trips_df = trips_df.unionByName(
                    table.cluster(
                        to_corrected_trips(ledger.read()).filter(
                            bronze.in_partitions(dates)
                        )
                    )
                )
            table.replace_partitions(
                to_target_layout(table, lake, trips_df),
                dates,
                backlog.receipt,
                clustered=True,
            )


def _exclude_corrected_trips(lake: Lake, trips_df: DataFrame) -> DataFrame:
    ledger = get_ledger_table(lake)
    return (
        anti_join_keys(trips_df, ledger.read().select(*TRIP_KEY))
        if ledger.exists()
        else trips_df
    )
