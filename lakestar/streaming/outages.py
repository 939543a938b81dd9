"""Per-vendor outage detection for the live feed, backed by Spark's state store.

The min and max receive time per time bucket are unaffected by redelivered messages. This stream therefore needs
neither the bronze table nor a watermark, and its state grows with elapsed time rather than message volume.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date
from pyspark.sql.streaming import StreamingQuery

from lakestar.functions.times import MINUTE, seconds_between
from lakestar.operators.rules import drop_null_rows
from lakestar.operators.temporal import compute_block_spans, find_gaps
from lakestar.plans.lake import Lake
from lakestar.plans.merge import REPLACE, KeyedTable
from lakestar.sources.files import input_path
from lakestar.streaming.feed import FEED_SCHEMA, typed_messages
from lakestar.streaming.runner import read_inbox, replay, start_stream

OUTAGE_SECONDS = 30 * MINUTE


def get_heartbeats_table(lake: Lake) -> KeyedTable:
    """Return the table of first and last receive times per vendor and time bucket."""
    return lake.table(
        "gold/feed_heartbeats", partition_by="received_date", key=("vendor_id", "block")
    )


def start_heartbeats(
    lake: Lake, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts heartbeats from the feed files arriving in ``inbox``."""
    heartbeats = get_heartbeats_table(lake)
    messages = drop_null_rows(
        typed_messages(read_inbox(lake.spark, inbox, FEED_SCHEMA)), ["vendor_id"]
    )
    spans = compute_block_spans(messages, ["vendor_id"], "received_at", OUTAGE_SECONDS)

    def upsert_batch(batch_df: DataFrame) -> None:
        heartbeats.merge(batch_df.withColumn("change", lit(REPLACE)), may_insert=False)

    spans_with_date = spans.withColumn("received_date", to_date("first"))
    return start_stream(
        lake, "feed_heartbeats", spans_with_date, upsert_batch, interval
    )


def find_feed_outages(lake: Lake) -> DataFrame:
    """Return the gaps longer than ``OUTAGE_SECONDS`` observed so far in each vendor's feed.

    An ongoing outage is flagged ``is_open`` and measured up to the latest message from any vendor.
    """
    spans = get_heartbeats_table(lake).read()
    closed_gaps = find_gaps(spans, ["vendor_id"], OUTAGE_SECONDS).withColumn(
        "is_open", lit(False)
    )
    last_seen = spans.groupBy("vendor_id").agg(F.max("last").alias("gap_start"))
    trailing_gaps = last_seen.withColumn(
        "gap_end", F.max("gap_start").over(Window.partitionBy())
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    open_gaps = trailing_gaps.filter(gap_seconds > OUTAGE_SECONDS)
    return closed_gaps.unionByName(
        open_gaps.withColumns(
            {"gap_minutes": gap_seconds / MINUTE, "is_open": lit(True)}
        )
    )


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the gaps of over 30 minutes in which the gateway received nothing from a vendor."""
    lake = Lake(spark)
    replay(spark, input_path(data_dir, "trip_feed"), partial(start_heartbeats, lake))
    return find_feed_outages(lake)
