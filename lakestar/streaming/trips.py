"""Streaming updates to the trip-level tables: silver trips, matched refunds and the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from lakestar.functions.times import DAY, seconds_between
from lakestar.operators.dedup import keep_least
from lakestar.operators.lookup import splittable_join
from lakestar.operators.rules import drop_null_rows
from lakestar.operators.temporal import asof_join
from lakestar.plans import views
from lakestar.plans.corrections import apply_corrections_to_lake
from lakestar.plans.gold import read_fact, to_dimension, to_fact
from lakestar.plans.lake import Lake
from lakestar.plans.merge import KeyedTable, label_changes, with_earlier_key_matches
from lakestar.plans.silver import to_trip_changes, with_trip_date
from lakestar.sources.files import input_path
from lakestar.sources.scratch import materialize
from lakestar.sources.tables import Table
from lakestar.specs import TRIP_KEY, TRIPS
from lakestar.streaming.feed import LiveTable, replay_feed, typed_messages
from lakestar.streaming.runner import RAW_TRIP_SCHEMA, read_inbox, replay, start_stream

CORRECTION_SCHEMA = f"correction_id bigint, issued_at timestamp_ntz, {RAW_TRIP_SCHEMA}"


def update_silver_trips(messages: Table, silver: KeyedTable) -> None:
    """Reapply the batch rules to trips with new messages, so that a reversal also deletes a stored trip."""
    backlog = messages.backlog_of(silver)
    history = with_earlier_key_matches(
        messages, backlog, typed_messages, TRIP_KEY
    ).select(*TRIPS.names, "is_earlier")
    measures = [
        count("*").alias("message_count"),
        bool_or("is_earlier").alias("is_known"),
    ]
    changes = to_trip_changes(
        keep_least(history, TRIP_KEY, measures=measures), is_new=~col("is_known")
    )
    silver.merge(materialize(changes.drop("is_earlier", "is_known")), backlog.receipt)


def match_refunds(
    typed_df: DataFrame, within_seconds: int = DAY, keep: Sequence[str] = ()
) -> DataFrame:
    """Left-join each refund (negative total) to the latest prior charge for the same trip and amount."""
    join_keys = [*TRIP_KEY, "amount"]
    transactions = with_trip_date(typed_df).withColumn("amount", F.abs("total_amount"))
    refunds = transactions.filter("total_amount < 0")
    refund_keys = (
        drop_null_rows(refunds, TRIP_KEY).select(*join_keys, "received_at").distinct()
    )
    charges = transactions.filter("total_amount > 0").select(
        *join_keys, "received_at", "message_id"
    )
    candidate_charges = splittable_join(
        charges, refunds.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    matches = asof_join(
        refund_keys, candidate_charges, join_keys, "received_at", within_seconds
    )
    return splittable_join(
        refunds, matches, [*join_keys, "received_at"], "left"
    ).select(
        col("message_id").alias("refund_id"),
        "vendor_id",
        col("received_at").alias("refund_at"),
        col("total_amount").alias("refund_amount"),
        col("match.message_id").alias("charge_id"),
        seconds_between("match.received_at", "received_at").alias("delay_seconds"),
        "trip_date",
        *keep,
    )


def update_refunds(messages: Table, refunds: KeyedTable) -> None:
    """Recompute the refund matches for each trip and amount with a new message.

    A refund has the same trip date as its charge, regardless of arrival order.
    """

    def with_amount(df: DataFrame) -> DataFrame:
        return typed_messages(df).withColumn("amount", F.abs("total_amount"))

    backlog = messages.backlog_of(refunds)
    history = with_earlier_key_matches(
        messages, backlog, with_amount, [*TRIP_KEY, "amount"]
    )
    transactions = materialize(
        history.select(
            *TRIP_KEY, "total_amount", "message_id", "received_at", "is_earlier"
        )
    )
    changes = label_changes(
        match_refunds(transactions, keep=["is_earlier"]),
        stays=lit(True),
        is_new=~col("is_earlier"),
    )
    refunds.merge(materialize(changes.drop("is_earlier")), backlog.receipt)


LIVE_SILVER_TRIPS = LiveTable(
    "silver/live_trips", "trip_date", update_silver_trips, TRIP_KEY
)
LIVE_REFUNDS = LiveTable("gold/refunds", "trip_date", update_refunds, ("refund_id",))


def start_fact_corrections(
    lake: Lake, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Start merging the correction files arriving in ``inbox`` into the fact table, and into silver if it exists.

    The dimension table is reloaded for every micro-batch, so a new release takes effect without a restart.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        apply_corrections_to_lake(lake, batch_df, inbox)

    return start_stream(
        lake,
        "fact_corrections",
        read_inbox(lake.spark, inbox, CORRECTION_SCHEMA),
        merge_batch,
        interval,
    )


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed into a silver trip table and return it. The result matches that of the batch rules."""
    return replay_feed(spark, data_dir, LIVE_SILVER_TRIPS)


def stream_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return every refund with its matching charge, if any."""
    return replay_feed(spark, data_dir, LIVE_REFUNDS).drop("trip_date")


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, stream the corrections into it and return the result."""
    lake = Lake(spark)
    lake.dim_location.overwrite(to_dimension(views.read_zones(spark, data_dir)))
    lake.fact_trip.overwrite(
        to_fact(views.trips(spark, data_dir), lake.dim_location.read())
    )
    replay(
        spark,
        input_path(data_dir, "trip_corrections"),
        lambda inbox: start_fact_corrections(lake, inbox),
    )
    return read_fact(lake)
