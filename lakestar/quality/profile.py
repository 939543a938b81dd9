"""Column statistics for the monthly files, derived from value counts so that rows are aggregated before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnan,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, TimestampType

from lakestar.functions.numbers import finite_or_null
from lakestar.plans import views
from lakestar.specs import TRIPS

# Raw columns that hold categorical codes rather than measurements.
CODED_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
)

# Lossless common type for unpivoting the columns of each type family together. All other types are cast to string.
COMMON_TYPES = {
    IntegralType: "bigint",
    FractionalType: "double",
    TimestampType: "timestamp",
}


def profile_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, NaN and exact distinct counts per monthly file and column, plus statistics for numeric columns."""
    columns_by_type: dict[str, list[str]] = {}
    for field in raw.select(*columns).schema:
        common_type = next(
            (
                name
                for base, name in COMMON_TYPES.items()
                if isinstance(field.dataType, base)
            ),
            "string",
        )
        columns_by_type.setdefault(common_type, []).append(field.name)
    profiles = (
        _summarize(
            _count_values(raw, names, common_type),
            is_numeric=common_type in ("bigint", "double"),
        )
        for common_type, names in columns_by_type.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def measure_drift(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's total variation distance from the previous monthly file: 0 if identical, 1 if disjoint."""
    counts = _count_values(raw, columns, "string")
    window = Window.partitionBy("column_name").orderBy("file_month")
    file_totals = (
        counts.groupBy("file_month", "column_name")
        .agg(F.sum("count").alias("file_rows"))
        .withColumns(
            {
                "earlier": lag("file_month").over(window),
                "later": lead("file_month").over(window),
            }
        )
    )

    def comparison_struct(current_col: str, previous_col: str, sign: int) -> Column:
        return expr(
            f"struct({current_col} AS file_month, {previous_col} AS previous_month, {sign} AS sign)"
        )

    # Emit each share twice: positive for the comparison with the previous file, negative for the one with the next.
    signed_shares = counts.join(file_totals, ["file_month", "column_name"]).select(
        "column_name",
        "value",
        (col("count") / col("file_rows")).alias("share"),
        inline(
            array(
                comparison_struct("file_month", "earlier", 1),
                comparison_struct("later", "file_month", -1),
            )
        ),
    )
    group_keys = ["file_month", "column_name", "previous_month"]
    changes = (
        signed_shares.dropna(subset=group_keys)
        .groupBy(*group_keys, "value")
        .agg(
            F.sum(col("sign") * col("share")).alias("change"),
            F.sum("sign").alias("presence"),
        )
    )
    return changes.groupBy(*group_keys).agg(
        (F.sum(F.abs("change")) / 2).alias("drift"),
        count_if(col("presence") == 1).alias("new_values"),
        count_if(col("presence") == -1).alias("vanished_values"),
    )


def raw_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every trip column in each monthly file."""
    return profile_columns(views.raw_trips(spark, data_dir), TRIPS.source_names)


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distribution drift in the categorical columns between consecutive monthly files."""
    return measure_drift(views.raw_trips(spark, data_dir), CODED_COLUMNS)


def _count_values(
    raw: DataFrame, columns: Sequence[str], common_type: str
) -> DataFrame:
    typed = raw.select(
        "file_month", *(col(name).cast(common_type).alias(name) for name in columns)
    )
    unpivoted = typed.unpivot("file_month", list(columns), "column_name", "value")
    return unpivoted.groupBy("file_month", "column_name", "value").count()


def _summarize(counts: DataFrame, is_numeric: bool) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    numeric_counts = counts.withColumn(
        "number", (col("value") if is_numeric else lit(None)).cast("double")
    )
    finite_value = finite_or_null("number")
    return numeric_counts.groupBy("file_month", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(isnull("value")).alias("null_count"),
        count_rows_where(isnan("number")).alias("nan_count"),
        count_if(isnotnull("value") & ~isnan("number")).alias("distinct_count"),
        when(lit(is_numeric), count_rows_where(col("number") < 0)).alias(
            "negative_count"
        ),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        try_divide(
            F.sum(finite_value * col("count")),
            count_rows_where(finite_value.isNotNull()),
        ).alias("mean_value"),
    )
