"""Read CSV, JSON or Parquet trip files into the trip schema. Malformed values never fail a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, reverse, transform, when

from lakestar.functions.parsing import (
    LOCAL_TIMESTAMP_PATTERN,
    SQL_TIMESTAMP_PATTERN,
    fold_case,
    has_text,
    json_members,
    parse_as,
)
from lakestar.operators.schema import enforce_schema, with_columns_unfused
from lakestar.session import set_utc_time_zone
from lakestar.sources.files import validate_format, read_raw
from lakestar.sources.staging import delivered_file_name
from lakestar.specs import TRIPS

# CSV fields map to the trip columns by position. They are read as strings so that a parse error affects only one field.
CSV_TEXT_SCHEMA = ", ".join(f"{name} string" for name in TRIPS.source_names)


def read_trips(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the trip columns from any supported format, without deduplicating, filtering or filling nulls."""
    validate_format(file_format)
    readers = {
        "csv": read_csv_trips,
        "json": read_json_trips,
        "parquet": read_parquet_trips,
    }
    return readers[file_format](spark, path).select(*TRIPS.names)


def read_delivery(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read source files for bronze. CSV and JSON values stay strings, as one bad value would break schema inference."""
    if file_format == "json":
        return _read_json_as_strings(spark, path)
    return read_raw(
        spark,
        path,
        file_format,
        **({"inferSchema": "false"} if file_format == "csv" else {}),
    )


def read_parquet_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files and enforce the trip schema, matching columns by name."""
    return enforce_schema(read_raw(spark, path, "parquet"), TRIPS.fields)


def read_csv_trips(spark: SparkSession, path: str) -> DataFrame:
    """Parse CSV into typed rows with ``file_name``. Missing and empty fields become null; extra fields are dropped."""
    raw_df = read_raw(spark, path, "csv", CSV_TEXT_SCHEMA)
    strings_df = raw_df.select(
        delivered_file_name(raw_df).alias("file_name"), *TRIPS.source_names
    )
    return _parse_trip_columns(strings_df, SQL_TIMESTAMP_PATTERN)


def read_json_trips(spark: SparkSession, path: str) -> DataFrame:
    """Parse each non-blank JSON line into a typed row with its ``file_name``.

    Keys are matched case-insensitively and the last duplicate key wins; Spark's JSON reader supports neither. A line
    that is not a single complete object yields nulls, and its raw text is kept in ``corrupt_line``.
    """
    return _parse_trip_columns(
        _read_json_as_strings(spark, path), LOCAL_TIMESTAMP_PATTERN
    )


def _read_json_as_strings(spark: SparkSession, path: str) -> DataFrame:
    set_utc_time_zone(spark)
    lines_df = spark.read.text(path).filter(has_text(col("value")))
    members = json_members(
        col("value"),
        verbatim=[field.source for field in TRIPS.fields if field.type == "string"],
    )
    parsed_df = lines_df.select(
        delivered_file_name(lines_df).alias("file_name"),
        "value",
        reverse(members).alias("members"),
    )
    # Separate projections make Spark parse each line and case-fold its keys once, rather than once per column.
    key_values_df = parsed_df.select(
        "file_name",
        when(isnull("members"), col("value")).alias("corrupt_line"),
        transform("members.key", lambda key: fold_case(key, TRIPS.source_names)).alias(
            "keys"
        ),
        col("members.value").alias("texts"),
    )
    string_cols = {
        name: expr(f"get(texts, int(array_position(keys, '{name}')) - 1)")
        for name in TRIPS.source_names
    }
    return with_columns_unfused(key_values_df, string_cols).select(
        "file_name", *string_cols, "corrupt_line"
    )


def _parse_trip_columns(df: DataFrame, timestamp_pattern: str) -> DataFrame:
    """Rename the source string columns to their declared names and parse them to their declared types."""
    typed_cols = {
        field.name: parse_as(col(field.name), field.type, timestamp_pattern)
        for field in TRIPS.fields
    }
    return with_columns_unfused(
        df.withColumnsRenamed(dict(zip(TRIPS.source_names, TRIPS.names))), typed_cols
    )
