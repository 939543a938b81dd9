"""Report on schema enforcement when writing batches to a table with a fixed schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull, lit

from lakestar.operators.schema import SchemaError, column_difference
from lakestar.sources.tables import Table


def attempt_overwrites(
    table: Table, batches: Sequence[DataFrame], watch: str
) -> DataFrame:
    """Try to overwrite ``table`` with each batch in order, and return one report row per attempt.

    The first write sets the schema. A later batch with unknown columns is rejected and leaves the table unchanged; one
    that is only missing columns is accepted. Each report row includes the table's row count and the null count of the
    ``watch`` column, both read back after the attempt.
    """
    reports = []
    for attempt, batch_df in enumerate(batches, start=1):
        table_columns = table.read().columns if table.exists() else batch_df.columns
        try:
            table.overwrite(batch_df)
            accepted = True
        except SchemaError:
            accepted = False
        report_df = table.read().agg(
            lit(attempt).alias("attempt"),
            lit(accepted).alias("accepted"),
            lit(",".join(column_difference(batch_df.columns, table_columns))).alias(
                "unknown_columns"
            ),
            lit(",".join(column_difference(table_columns, batch_df.columns))).alias(
                "missing_columns"
            ),
            count("*").alias("rows_after"),
            count_if(isnull(watch)).alias("null_rows_after"),
        )
        reports.append(report_df)
    return reduce(DataFrame.unionByName, reports)
