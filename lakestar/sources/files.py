"""Readers for raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakestar.operators.schema import cast_ntz_to_utc
from lakestar.session import set_utc_time_zone

# Comma-delimited, with embedded quotes escaped by doubling. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "csv": {**CSV_DIALECT, "header": "true", "inferSchema": "true"},
    "json": {},
    "parquet": {},
}


def validate_format(file_format: str) -> None:
    """Raise ``ValueError`` unless the format is ``csv``, ``json`` or ``parquet`` (case-sensitive)."""
    if file_format not in READ_OPTIONS:
        raise ValueError(
            f"cannot read format {file_format!r}; choose one of {', '.join(READ_OPTIONS)}"
        )


def read_raw(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read raw files as is, interpreting timestamps without a time zone as UTC.

    Without a ``schema``, CSV and JSON types are inferred, which costs an extra pass over the files.
    """
    validate_format(file_format)
    set_utc_time_zone(spark)
    df = spark.read.load(
        path,
        format=file_format,
        schema=schema,
        **{**READ_OPTIONS[file_format], **options},
    )
    return cast_ntz_to_utc(df)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name`` in ``data_dir``, which may be a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir``."""
    return read_raw(spark, input_path(data_dir, name), "parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions. Use before expensive parsing."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
