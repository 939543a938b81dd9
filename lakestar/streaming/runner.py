"""Structured Streaming helpers for ingesting Parquet files as they arrive in a directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakestar.operators.schema import cast_ntz_to_utc
from lakestar.plans.lake import Lake
from lakestar.session import set_utc_time_zone
from lakestar.sources.replay import read_in_batches
from lakestar.sources.scratch import create_scratch_folder

# The trip schema as written by the gateway.
RAW_TRIP_SCHEMA = """
    vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint,
    trip_distance double, ratecodeid bigint, store_and_fwd_flag string, pulocationid int, dolocationid int,
    payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double,
    cbd_congestion_fee double
"""

# A backlog larger than this is split across multiple micro-batches.
MAX_BATCH_BYTES = 64 * 1024**3

REPLAY_BATCHES = 3


def read_inbox(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Read the Parquet files arriving in ``inbox`` as a streaming DataFrame."""
    set_utc_time_zone(spark)
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(inbox)
    )
    return cast_ntz_to_utc(stream_df)


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes new and updated rows to ``on_batch``, checkpointed in the lake under ``name``.

    With a trigger ``interval`` such as ``"5 minutes"``, it runs until stopped. Otherwise it stops once caught up.
    The last micro-batch is reprocessed after a failure, so ``on_batch`` must be idempotent.
    """
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: on_batch(batch_df))
        .option("checkpointLocation", f"{lake.base_folder}/checkpoints/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def replay(
    spark: SparkSession,
    archive_path: str,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay an entire archived log through the query that ``start_query`` starts on an inbox directory.

    The log is delivered in batches. The query stops after each batch and resumes from its checkpoint for the next.
    """
    inbox = create_scratch_folder(spark, "inbox")
    for batch_df in read_in_batches(spark, archive_path, num_batches):
        batch_df.write.mode("append").parquet(inbox)
        start_query(inbox).awaitTermination()
