"""Audit columns that record each row's source and load time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit, to_date

AUDIT_COLUMNS = ("_ingested_date", "_data_source", "_load_timestamp")


def add_audit(
    df: DataFrame, source: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add audit columns for the ingestion date, the configured ``source`` path and the load timestamp.

    Spark evaluates the current timestamp once per query, so all rows in a write get the same value, even if tasks are
    retried. Pass ``loaded_at`` to reproduce an earlier load exactly.
    """
    load_timestamp = current_timestamp() if loaded_at is None else lit(loaded_at)
    return df.withColumns(
        dict(zip(AUDIT_COLUMNS, (to_date(load_timestamp), lit(source), load_timestamp)))
    )


def drop_audit(df: DataFrame) -> DataFrame:
    """Drop the audit columns, if present."""
    return df.drop(*AUDIT_COLUMNS)
