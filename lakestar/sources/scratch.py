"""Scratch space on the cluster's shared storage, which survives executor loss."""

import re
import tempfile
from collections.abc import Sequence
from contextvars import ContextVar
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakestar.session import joins_within_buckets
from lakestar.sources.filesystem import Folder

# Makes Spark delete a write's shuffle files when it finishes, rather than at the next garbage collection.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_step_folders: ContextVar[list[str] | None] = ContextVar("step_folders", default=None)


class BucketSpec(NamedTuple):
    """Bucketing for intermediate results: rows are hashed by the ``key`` columns into ``number`` buckets."""

    key: Sequence[str]
    number: int


class TemporarySteps:
    """A context manager that frees the disk space used by intermediate results.

    Shuffle files are deleted as soon as the step that needs them is written. Directories that ``materialize`` creates
    inside the block are deleted on exit, so only DataFrames returned by ``keep`` remain valid. Blocks can be nested.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "TemporarySteps":
        self._outer_folders = _step_folders.get()
        self._outer_cleanup = self._spark.conf.get(SHUFFLE_CLEANUP_CONF)
        _step_folders.set(self._folders)
        self._spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        _step_folders.set(self._outer_folders)
        self._spark.conf.set(SHUFFLE_CLEANUP_CONF, self._outer_cleanup)
        for folder in self._folders:
            Folder(self._spark, folder).remove_if_temporary()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the enclosing scope so that it outlives this block."""
        token = _step_folders.set(self._outer_folders)
        try:
            return materialize(df)
        finally:
            _step_folders.reset(token)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lives as long as the application."""
    root = _get_scratch_root(spark).rstrip("/")
    return f"{root}/{Folder(spark, root).make_temporary_child(f'lakestar-{purpose}')}"


def materialize(df: DataFrame, bucket_spec: BucketSpec | None = None) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives downstream steps
    column pruning and accurate size statistics for join planning.

    Results with the same ``bucket_spec`` are read one bucket per task, so windows, aggregations and joins that include
    the bucket key need no shuffle between steps. ``df`` should already be partitioned to match.
    """
    folder = create_scratch_folder(df.sparkSession, "step")
    if (tracked_folders := _step_folders.get()) is not None:
        tracked_folders.append(folder)
    if bucket_spec:
        return _write_bucketed(df, bucket_spec, f"{folder}/rows")
    df.write.parquet(f"{folder}/rows", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def materialize_with_metrics(
    df: DataFrame, bucket_spec: BucketSpec | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and observe aggregate metrics during the write, saving loops one Spark job per iteration."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items())),
        bucket_spec,
    )
    return materialized_df, observation.get


def delete_materialized(df: DataFrame) -> None:
    """Delete the files of a ``materialize`` result that is no longer needed, such as one from a previous iteration."""
    for folder in {unquote(path).rsplit("/", 2)[0] for path in df.inputFiles()}:
        Folder(df.sparkSession, folder).remove_if_temporary()


def _write_bucketed(df: DataFrame, bucket_spec: BucketSpec, path: str) -> DataFrame:
    """Write via a catalog table, which bucketing requires, then drop it. The result retains the bucket metadata."""
    spark = df.sparkSession
    table_name = f"lakestar_step_{uuid4().hex}"
    with joins_within_buckets(spark):
        df.write.bucketBy(bucket_spec.number, *bucket_spec.key).saveAsTable(
            table_name, "parquet", path=path, compression="zstd"
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lakestar-"))
    return configured_dir or sc.getCheckpointDir()
