"""Ingest vendor trip deliveries in CSV and JSON, separately or combined with the Parquet files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakestar.operators.audit import add_audit, drop_audit
from lakestar.operators.dedup import keep_least
from lakestar.plans.lake import Lake
from lakestar.plans.silver import to_silver_trips
from lakestar.session import run_concurrently
from lakestar.sources.deliveries import read_csv_trips, read_json_trips, read_trips
from lakestar.sources.files import input_path, read_input
from lakestar.sources.staging import stage_lines
from lakestar.sources.tables import Table
from lakestar.specs import TRIP_KEY


def load_csv_trips(table: Table, path: str) -> None:
    """Overwrite ``table`` with the typed CSV records at ``path``, plus audit columns."""
    table.overwrite(add_audit(read_csv_trips(table.spark, path), path))


def load_json_trips(table: Table, path: str) -> None:
    """Overwrite ``table`` with the typed JSON records at ``path``, plus audit columns. Malformed lines are retained."""
    table.overwrite(add_audit(read_json_trips(table.spark, path), path))


def union_deliveries(
    spark: SparkSession, deliveries: Sequence[tuple[str, str]]
) -> DataFrame:
    """Union the typed rows of all ``(path, format)`` deliveries, adding ``source_format`` and audit columns."""
    typed_dfs = [
        add_audit(
            read_trips(spark, path, file_format).withColumn(
                "source_format", lit(file_format)
            ),
            path,
        )
        for path, file_format in deliveries
    ]
    return reduce(DataFrame.unionByName, typed_dfs)


def build_silver_from_deliveries(
    table: Table, deliveries: Sequence[tuple[str, str]]
) -> None:
    """Overwrite ``table`` with silver trips built from the union of all ``(path, format)`` deliveries.

    Trips are deduplicated by key, and ``source_format`` identifies the source of the retained row. An unsupported
    format is rejected before anything is written.
    """
    table.overwrite(
        to_silver_trips(keep_least(union_deliveries(table.spark, deliveries), TRIP_KEY))
    )


def stage_deliveries(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """Stage the text inputs in ``data_dir`` and return ``(path, format)`` for the Parquet, CSV and JSON deliveries."""
    csv_path, json_path = run_concurrently(
        spark, lambda: _stage_csv(spark, data_dir), lambda: _stage_json(spark, data_dir)
    )
    return [
        (input_path(data_dir, "raw_trips"), "parquet"),
        (csv_path, "csv"),
        (json_path, "json"),
    ]


def ingest_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV deliveries with the trip schema enforced, and return the typed rows."""
    table = Lake(spark).table("bronze/csv_trips")
    load_csv_trips(table, _stage_csv(spark, data_dir))
    return drop_audit(table.read())


def ingest_trips_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON deliveries with the trip schema enforced, and return the typed rows and malformed lines."""
    table = Lake(spark).table("bronze/json_trips")
    load_json_trips(table, _stage_json(spark, data_dir))
    return drop_audit(table.read())


def ingest_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one silver trip table from the Parquet, CSV and JSON deliveries, and return it."""
    table = Lake(spark).silver_trips
    build_silver_from_deliveries(table, stage_deliveries(spark, data_dir))
    return drop_audit(table.read())


def _stage_csv(spark: SparkSession, data_dir: str) -> str:
    return stage_lines(read_input(spark, data_dir, "trip_csv_lines"), has_header=True)


def _stage_json(spark: SparkSession, data_dir: str) -> str:
    return stage_lines(read_input(spark, data_dir, "trip_json_lines"), has_header=False)
