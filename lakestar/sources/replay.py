"""Replay an archived log, such as the trip feed or the corrections, in batches that simulate incremental arrival."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakestar.session import set_utc_time_zone

DEFAULT_DELIVERY_DATE = date(1970, 1, 1)


def split_by_date(df: DataFrame, date_col: str) -> list[tuple[DataFrame, date]]:
    """Return a (DataFrame, date) batch per distinct date, such as a monthly file or a lookup release, oldest first.

    Empty input yields one empty batch, so that loading all batches still creates a table.
    """
    dates = sorted(day for (day,) in df.select(date_col).distinct().collect())
    return [
        (df.filter(col(date_col) == day), day)
        for day in dates or [DEFAULT_DELIVERY_DATE]
    ]


def read_in_batches(
    spark: SparkSession, path: str, num_batches: int
) -> list[DataFrame]:
    """Split a Parquet log into consecutive batches by row index within each file. Every row is in exactly one batch.

    File order is preserved, so redelivered and late-arriving records fall into later batches, as they did originally.
    """
    set_utc_time_zone(spark)
    log_df = spark.read.parquet(path)
    row_index = col("_metadata.row_index")
    batch_size = (log_df.agg(F.max(row_index)).first()[0] or 0) // num_batches + 1
    return [
        log_df.filter(row_index.between(start, start + batch_size - 1))
        for start in range(0, num_batches * batch_size, batch_size)
    ]
