"""Data quality checks on raw CSV and JSON lines, before type casting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    from_csv,
    get,
    lit,
    posexplode,
    when,
)

from lakestar.functions import parsing
from lakestar.operators.schema import with_columns_unfused
from lakestar.sources.deliveries import CSV_TEXT_SCHEMA
from lakestar.sources.files import CSV_DIALECT, read_input, ensure_min_partitions
from lakestar.specs import TRIPS


def infer_csv_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and header column.

    All files are processed together: each value is checked independently, and results are combined before the shuffle.
    """
    column_key = ["file_name", "column_position"]
    fields = (
        lines.filter(parsing.has_text(col("line_text")))
        .select(
            "file_name", "line_no", posexplode(parsing.csv_fields(col("line_text")))
        )
        .withColumns(
            {"column_position": col("pos") + 1, "text": parsing.unquote_csv(col("col"))}
        )
    )
    headers = (
        fields.filter("line_no = 1")
        .groupBy(*column_key)
        .agg(F.min("text").alias("column_name"))
    )
    is_non_empty = col("text") != ""
    column_stats = (
        fields.filter("line_no != 1")
        .groupBy(*column_key)
        .agg(
            bit_and(
                when(is_non_empty, parsing.compatible_type_mask(col("text")))
            ).alias("types"),
            count_if(is_non_empty).alias("filled_values"),
            count("*").alias("records"),
        )
    )
    # Every record has a first field, so the maximum count across a file's columns is its record count.
    null_values = expr(
        "max(records) OVER (PARTITION BY file_name) - filled_values AS null_values"
    )
    inferred_type = parsing.narrowest_type(col("types")).alias("inferred_type")
    column_profiles = headers.join(column_stats, column_key, "left").fillna(0)
    return column_profiles.select(
        *column_key, "column_name", inferred_type, "filled_values", null_values
    )


def list_json_fields(lines: DataFrame) -> DataFrame:
    """Count the lines and files containing each combination of top-level key (exact spelling) and value type."""
    tags = lines.select(
        "file_name", explode(parsing.json_member_tags(col("line_text"))).alias("tag")
    )
    field_name, value_kind = parsing.describe_json_tag(col("tag"))
    known_fields = TRIPS.source_names
    return (
        tags.groupBy("tag", "file_name")
        .count()
        .groupBy(field_name.alias("field_name"), value_kind.alias("value_kind"))
        .agg(
            F.sum("count").alias("line_count"),
            count("*").alias("file_count"),
            F.min("file_name").alias("first_file"),
        )
        .withColumn(
            "in_schema",
            parsing.fold_case(col("field_name"), known_fields).isin(known_fields),
        )
    )


def list_cast_failures(lines: DataFrame) -> DataFrame:
    """Count the CSV values that the loader casts to null, per column and raw value, using the loader's parsers."""
    records = lines.filter(col("line_no") != 1).select(
        "file_name",
        "line_id",
        from_csv("line_text", CSV_TEXT_SCHEMA, CSV_DIALECT).alias("record"),
    )
    column_types = {
        field.source.lower(): field.type
        for field in TRIPS.fields
        if field.type != "string"
    }
    failed_values = {
        name: when(
            parsing.parse_as(records.record[name], data_type).isNull(),
            records.record[name],
        )
        for name, data_type in column_types.items()
    }
    checked = with_columns_unfused(records, failed_values)
    fields = checked.select(
        "file_name",
        "line_id",
        posexplode(array(*column_types)).alias("place", "raw_value"),
    )
    return (
        fields.filter(col("raw_value") != "")
        .groupBy(
            get(lit(list(column_types)), "place").alias("column_name"), "raw_value"
        )
        .agg(
            count("*").alias("failures"),
            count_distinct("file_name").alias("file_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered CSV file to detect drift from the trip schema."""
    return infer_csv_types(
        ensure_min_partitions(read_input(spark, data_dir, "trip_csv_lines"))
    )


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and value types in the delivered JSON files to detect new and changed fields."""
    return list_json_fields(
        ensure_min_partitions(read_input(spark, data_dir, "trip_json_lines"))
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivered CSV values that schema enforcement silently casts to null."""
    return list_cast_failures(
        ensure_min_partitions(read_input(spark, data_dir, "trip_csv_lines"))
    )
