"""Bronze layer: raw source data plus audit columns. Loads overwrite the rows and allow schema evolution."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from lakestar.operators.audit import add_audit
from lakestar.plans.lake import Lake
from lakestar.sources.deliveries import read_delivery
from lakestar.sources.files import input_path, read_input, read_raw
from lakestar.sources.staging import stage_as_csv
from lakestar.specs import LOCATIONS, PICKUP


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV by header, casting known columns to their declared types and leaving others as strings.

    Schema inference is disabled, so a zone named ``007`` keeps its leading zeros. Empty strings are read as null;
    ``N/A`` is not.
    """
    raw_df = read_raw(spark, path, "csv", inferSchema="false", multiLine="true")
    column_types = {field.source.lower(): field.type for field in LOCATIONS.fields}
    known_columns = [name for name in raw_df.columns if name.lower() in column_types]
    return raw_df.withColumns(
        {
            name: raw_df[name].try_cast(column_types[name.lower()])
            for name in known_columns
        }
    )


def load_bronze_trips(
    lake: Lake, path: str, run_id: str | None = None, file_format: str = "parquet"
) -> None:
    """Overwrite the bronze trip table with the files at ``path``."""
    overwrite_bronze_trips(
        lake, read_delivery(lake.spark, path, file_format), path, run_id
    )


def overwrite_bronze_trips(
    lake: Lake, raw_df: DataFrame, source: str, run_id: str | None = None
) -> None:
    """Overwrite the bronze trip table. Downstream tables inherit its ``history_id`` to track lineage."""
    properties = {
        "run_id": run_id,
        "source": source,
        "files": [source],
        "history_id": uuid4().hex,
    }
    bronze_df = lake.bronze_trips.cluster_scan(to_bronze_trips(lake, raw_df, source))
    lake.bronze_trips.overwrite(
        bronze_df, evolve=True, properties=properties, clustered=True
    )


def to_bronze_trips(lake: Lake, raw_df: DataFrame, source: str) -> DataFrame:
    """Add audit columns to raw trips, plus the ``trip_date`` partition column if the table is partitioned."""
    audited_df = add_audit(raw_df, source)
    pickup_date = to_date(col(PICKUP).try_cast("timestamp"))
    return (
        audited_df.withColumn("trip_date", pickup_date)
        if lake.bronze_trips.partition_by
        else audited_df
    )


def load_bronze_locations(lake: Lake, path: str, run_id: str | None = None) -> None:
    """Overwrite the bronze location table with the lookup CSV at ``path``."""
    bronze_df = add_audit(read_lookup_csv(lake.spark, path), path)
    lake.bronze_locations.overwrite(
        bronze_df, evolve=True, properties={"run_id": run_id, "source": path}
    )


def stage_lookup(spark: SparkSession, data_dir: str) -> str:
    """Stage the zone lookup from ``data_dir`` as CSV and return its path."""
    return stage_as_csv(read_input(spark, data_dir, "raw_zones"))


def read_input_as_bronze(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and add audit columns, for jobs that do not need a persisted bronze table."""
    return add_audit(read_input(spark, data_dir, name), input_path(data_dir, name))


def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips into the bronze table unchanged, and return that table."""
    lake = Lake(spark)
    load_bronze_trips(lake, input_path(data_dir, "raw_trips"))
    return lake.bronze_trips.read()


def bronze_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup from CSV into the bronze table unchanged, and return that table."""
    lake = Lake(spark)
    load_bronze_locations(lake, stage_lookup(spark, data_dir))
    return lake.bronze_locations.read()


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips in the legacy schema and then the current one, overwriting the rows and merging the schemas."""
    lake = Lake(spark)
    for input_name in ("legacy_trips", "raw_trips"):
        load_bronze_trips(lake, input_path(data_dir, input_name))
    return lake.bronze_trips.read()
