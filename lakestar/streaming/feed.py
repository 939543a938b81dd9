"""Exactly-once ingestion of the live trip feed into bronze, with incremental updates to downstream tables.

Messages can be redelivered or arrive days late, and late data must not be dropped, which rules out a watermark.
Without one, Spark's state store would grow without bound. State is kept in date-partitioned tables instead, and each
micro-batch reads only the partitions that it affects.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakestar.operators.audit import add_audit
from lakestar.operators.schema import enforce_schema
from lakestar.plans.lake import Lake
from lakestar.plans.silver import with_trip_date
from lakestar.sources.files import input_path
from lakestar.sources.scratch import TemporarySteps
from lakestar.sources.tables import Table
from lakestar.specs import TRIPS
from lakestar.streaming.runner import RAW_TRIP_SCHEMA, read_inbox, replay, start_stream

FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, {RAW_TRIP_SCHEMA}"


@dataclass(frozen=True)
class LiveTable:
    """A table derived from the feed. ``update(messages, table)`` applies the unprocessed bronze messages to it."""

    name: str
    partition_by: str
    update: Callable[[Table, Table], None]
    key: Sequence[str] = ()

    def of(self, lake: Lake) -> Table:
        """Return the table for this definition in ``lake``."""
        return lake.table(self.name, self.partition_by, self.key)


def get_messages_table(lake: Lake) -> Table:
    """Return the lake's append-only bronze table, which has one row per message."""
    return lake.table("bronze/trip_messages", partition_by="trip_date")


def typed_messages(messages: DataFrame) -> DataFrame:
    """Rename and cast the columns of bronze messages to the silver schema."""
    return enforce_schema(messages, TRIPS.fields, keep=["message_id", "received_at"])


def append_new_messages(messages: Table, batch_df: DataFrame, source: str) -> None:
    """Deduplicate the batch by ``message_id`` and append the messages that are not already in the table.

    A redelivered message is an exact duplicate with the same trip date, so only IDs in the batch's partitions are read.
    """
    dated_df = with_trip_date(batch_df)
    new_df = dated_df.dropDuplicates(["message_id"])
    if messages.exists():
        # Semi-join with the batch's IDs first, so Spark can avoid shuffling the stored IDs when the batch is small.
        batch_ids_df = batch_df.select("message_id").distinct()
        existing_df = messages.read(messages.partitions_of(dated_df)).join(
            batch_ids_df, "message_id", "left_semi"
        )
        new_df = new_df.join(existing_df, "message_id", "left_anti")
    messages.append(add_audit(new_df, source))


def start_feed(
    lake: Lake,
    input_dir: str,
    tables: Sequence[LiveTable] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Start ingesting the feed files that arrive in ``input_dir``, updating ``tables`` after every micro-batch."""
    lake.require_mergeable()
    messages = get_messages_table(lake)
    targets = [table.of(lake) for table in tables]

    def process_batch(batch_df: DataFrame) -> None:
        append_new_messages(messages, batch_df, input_dir)
        for table, target in zip(tables, targets):
            with TemporarySteps(lake.spark):
                table.update(messages, target)

    return start_stream(
        lake,
        "trip_feed",
        read_inbox(lake.spark, input_dir, FEED_SCHEMA),
        process_batch,
        interval,
    )


def replay_feed(
    spark: SparkSession, data_dir: str, table: LiveTable | None = None
) -> DataFrame:
    """Replay the archived feed in ``data_dir`` into a new lake and read ``table``, or the bronze messages by default."""
    lake = Lake(spark)
    replay(
        spark,
        input_path(data_dir, "trip_feed"),
        lambda input_dir: start_feed(lake, input_dir, [table] if table else []),
    )
    return (table.of(lake) if table else get_messages_table(lake)).read()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into bronze across stream restarts and return the deduplicated messages with audit columns."""
    return replay_feed(spark, data_dir).drop("trip_date")
