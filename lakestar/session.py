"""Helpers for creating, configuring and sharing a SparkSession."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    # Unlike the default INT96 encoding, this one has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to ``spark-submit`` by default."""
    builder = SparkSession.builder.appName("lakestar").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_utc_time_zone(spark: SparkSession) -> None:
    """Set the session time zone to UTC.

    Trip dates, durations and the string hashed into the trip key all depend on the session time zone. Every reader
    calls this so that the same input produces the same tables on any host.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def splits_of_at_most(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily cap the input split size at ``max_bytes``. A lower session setting is left unchanged."""
    original_value = spark.conf.get(MAX_PARTITION_BYTES_CONF)
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", original_value.lower()).groups()
    if int(number) * 1024 ** " kmgtp".index(unit) <= max_bytes:
        yield
        return
    spark.conf.set(MAX_PARTITION_BYTES_CONF, str(max_bytes))
    try:
        yield
    finally:
        spark.conf.set(MAX_PARTITION_BYTES_CONF, original_value)


@contextmanager
def joins_within_buckets(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow shuffle-free joins when both sides are bucketed by a subset of the join keys."""
    if spark.conf.get(REQUIRE_ALL_CLUSTER_KEYS_CONF).lower() == "false":
        yield
        return
    spark.conf.set(REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")
    try:
        yield
    finally:
        spark.conf.set(REQUIRE_ALL_CLUSTER_KEYS_CONF, "true")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently on one session and return their results.

    Waits for all steps to finish. If any failed, raises the exception of the first one in argument order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
