"""Merge vendor trip corrections into existing tables without a full rebuild.

A correction is a complete trip record. The latest correction per trip key is upserted or, if invalid, deletes the trip.
Corrections are first written to an append-only ledger, which accepts only versions newer than those already recorded
and retains deletes. Each table is then synced with the ledger by patching the affected trips. The result is therefore
independent of ordering, batching, replays and interruptions between steps.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from lakestar.functions.changes import describe_change
from lakestar.functions.times import month_start
from lakestar.operators.audit import add_audit, drop_audit
from lakestar.operators.dedup import keep_latest
from lakestar.operators.rules import (
    violates,
    fill_defaults,
    is_valid_row,
    drop_null_rows,
)
from lakestar.operators.schema import enforce_schema
from lakestar.operators.sieve import anti_join_keys
from lakestar.plans import views
from lakestar.plans.gold import merge_into_trip_tables
from lakestar.plans.lake import Lake
from lakestar.plans.silver import (
    to_silver_trips,
    write_silver_trips,
    to_trip_changes,
    with_trip_date,
)
from lakestar.sources.files import input_path, read_input
from lakestar.sources.replay import read_in_batches
from lakestar.sources.tables import Backlog, Table
from lakestar.specs import CORE_MEASURES, PICKUP, TRIP_KEY, TRIPS

# Ordering columns for a trip's corrections; the highest values identify the latest version.
VERSION_COLUMNS = ("issued_at", "correction_id")

SUMMARY_KEY = ("trip_date", "vendor_id")
REPLAY_BATCHES = 2


def get_ledger_table(lake: Lake) -> Table:
    """Return the lake's ledger table of accepted corrections."""
    return lake.table("silver/correction_ledger", partition_by="trip_month")


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Enforce the trip schema on raw corrections and return the latest per trip key, dropping keys with nulls."""
    typed_df = drop_null_rows(
        enforce_schema(corrections_df, TRIPS.fields, keep=VERSION_COLUMNS), TRIP_KEY
    )
    return keep_latest(typed_df, TRIP_KEY, VERSION_COLUMNS)


def record_corrections(ledger: Table, corrections_df: DataFrame, source: str) -> None:
    """Append each trip's latest correction to the ledger if it is newer than every version already recorded."""
    incoming_df = get_latest_corrections(corrections_df).withColumn(
        "trip_month", month_start(PICKUP)
    )
    if ledger.exists():
        typed_df = enforce_schema(corrections_df, TRIPS.fields)
        existing_df = ledger.read(
            ledger.partitions_of(typed_df.withColumn("trip_month", month_start(PICKUP)))
        )
        key_conditions = [incoming_df[name] == existing_df[name] for name in TRIP_KEY]
        incoming_df = incoming_df.join(
            existing_df,
            [
                *key_conditions,
                _version_struct(existing_df) >= _version_struct(incoming_df),
            ],
            "left_anti",
        )
    ledger.append(add_audit(incoming_df, source))


def to_corrected_trips(corrections_df: DataFrame) -> DataFrame:
    """Convert ledger rows to silver trips, keeping each trip's latest row if it is valid."""
    return to_silver_trips(keep_latest(corrections_df, TRIP_KEY, VERSION_COLUMNS)).drop(
        *VERSION_COLUMNS, "trip_month"
    )


def merge_corrections(lake: Lake) -> None:
    """Merge pending ledger corrections into the silver trip and fact tables, where they exist."""

    def get_changes(backlog: Backlog) -> DataFrame:
        latest_df = keep_latest(backlog.rows, TRIP_KEY, VERSION_COLUMNS).drop(
            *VERSION_COLUMNS, "trip_month"
        )
        return to_trip_changes(latest_df, is_new=lit(False))

    merge_into_trip_tables(lake, get_ledger_table(lake), get_changes, may_insert=False)


def apply_corrections_to_lake(
    lake: Lake, corrections_df: DataFrame, source: str
) -> None:
    """Record raw corrections in the lake's ledger, and merge them into its trip tables."""
    lake.require_mergeable()
    record_corrections(get_ledger_table(lake), corrections_df, source)
    merge_corrections(lake)


def build_daily_summary(trips_df: DataFrame) -> DataFrame:
    """Aggregate trip count, distance, revenue and maximum total amount by date and vendor."""
    return (
        views.filter_finite_trips(trips_df)
        .groupBy(*SUMMARY_KEY)
        .agg(
            count("*").alias("trip_count"),
            F.sum("trip_distance").alias("distance"),
            F.sum("total_amount").alias("revenue"),
            F.max("total_amount").alias("max_total"),
        )
    )


def refresh_summary(summary: Table, trips: Table, ledger: Table) -> None:
    """Incrementally refresh the daily ``summary`` of the date-partitioned ``trips`` table from the ledger.

    Affected groups are recomputed rather than adjusted, because a maximum cannot be reversed incrementally. Corrections
    are merged on read, so ``trips`` is not rewritten and does not need to have them applied already.
    """
    backlog = ledger.backlog_of(summary)
    if not backlog.partitions:
        return
    affected_keys_df = with_trip_date(backlog.rows).select(*SUMMARY_KEY).distinct()
    existing_df = trips.read(trips.partitions_of(affected_keys_df))
    corrections_df = ledger.read(backlog.partitions)
    unchanged_trips_df = anti_join_keys(existing_df, corrections_df.select(*TRIP_KEY))
    current_trips_df = unchanged_trips_df.unionByName(
        to_corrected_trips(corrections_df), allowMissingColumns=True
    )
    recomputed_df = build_daily_summary(current_trips_df).join(
        affected_keys_df, list(SUMMARY_KEY), "left_semi"
    )
    unaffected_df = summary.read().join(
        affected_keys_df, list(SUMMARY_KEY), "left_anti"
    )
    summary.overwrite(unaffected_df.unionByName(recomputed_df), backlog.receipt)


def list_changes(trips_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Return one row per silver trip that the raw corrections insert, update or delete."""
    latest_df = fill_defaults(get_latest_corrections(corrections_df), TRIPS.defaults)
    after_df = latest_df.select(
        *TRIP_KEY,
        when(~violates(is_valid_row(TRIPS)), struct(*TRIPS.attributes)).alias("new"),
    )
    before_df = trips_df.select(*TRIP_KEY, struct(*TRIPS.attributes).alias("old"))
    old, new = col("old"), col("new")
    return (
        after_df.join(before_df, list(TRIP_KEY), "left")
        .filter(~old.eqNullSafe(new))
        .select(
            *TRIP_KEY,
            *describe_change(old, new, TRIPS.attributes),
            old["total_amount"].alias("old_total"),
            new["total_amount"].alias("new_total"),
        )
    )


def silver_trips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections in batches into a stored silver trip table, and return that table."""
    lake = Lake(spark)
    path = input_path(data_dir, "trip_corrections")
    write_silver_trips(lake, data_dir)
    for batch_df in read_in_batches(spark, path, REPLAY_BATCHES):
        apply_corrections_to_lake(lake, batch_df, path)
    return drop_audit(lake.silver_trips.read())


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily summary per vendor, refresh it after each batch of corrections, and return it."""
    lake = Lake(spark)
    ledger = get_ledger_table(lake)
    path = input_path(data_dir, "trip_corrections")
    trips = lake.table("silver/trip_measures", partition_by="trip_date")
    summary = lake.table("gold/daily_summary")
    trips.overwrite(
        views.trips(spark, data_dir).select("trip_date", *TRIP_KEY, *CORE_MEASURES)
    )
    summary.overwrite(build_daily_summary(trips.read()))
    for batch_df in read_in_batches(spark, path, REPLAY_BATCHES):
        record_corrections(ledger, batch_df, path)
        refresh_summary(summary, trips, ledger)
    return summary.read()


def trip_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of the silver trips that corrections insert, update or delete, with the changed columns."""
    return list_changes(
        views.trips(spark, data_dir), read_input(spark, data_dir, "trip_corrections")
    )


def _version_struct(corrections_df: DataFrame) -> Column:
    return struct(*(corrections_df[name] for name in VERSION_COLUMNS))
