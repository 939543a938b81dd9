"""Measure overlap between the Parquet, CSV and JSON feeds to assess whether a feed is reliable or can be retired."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, count_if, struct, when

from lakestar.operators.dedup import order_timestamps_first
from lakestar.operators.rules import drop_null_rows
from lakestar.plans.ingest import union_deliveries, stage_deliveries
from lakestar.sources.files import READ_OPTIONS
from lakestar.specs import TRIP_KEY, TRIPS


def measure_overlap(
    deliveries: DataFrame, formats: Collection[str] = tuple(READ_OPTIONS)
) -> DataFrame:
    """Count non-null trip keys by the combination of source formats they appear in, such as ``csv+parquet``.

    A trip is conflicting if any of its typed rows differ, whether within one format or across formats.
    """
    attributes = struct(*TRIPS.attributes)
    present_formats = (
        when(bool_or(col("source_format") == name), name) for name in sorted(formats)
    )
    return (
        drop_null_rows(deliveries, TRIP_KEY)
        .groupBy(*order_timestamps_first(deliveries, TRIP_KEY))
        .agg(
            concat_ws("+", *present_formats).alias("formats"),
            count("*").alias("rows"),
            (F.min(attributes) != F.max(attributes)).alias("conflicts"),
        )
        .groupBy("formats")
        .agg(
            count("*").alias("trip_count"),
            F.sum("rows").alias("row_count"),
            count_if("conflicts").alias("conflicting_trips"),
        )
    )


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of trips and conflicting trips for each combination of source formats."""
    return measure_overlap(union_deliveries(spark, stage_deliveries(spark, data_dir)))
