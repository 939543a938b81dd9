"""Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new rows, so a failed job loses data. Here each write
goes to a new directory and is then committed by publishing a small manifest that lists the active directories::

    <table>/data/write=0000000002-<id>/trip_date=2025-09-01/part-*.parquet
    <table>/manifests/0000000002.json

Files are immutable and never deleted, so a DataFrame read from a table stays valid while it is used to rewrite that
table. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, floor, lit, xxhash64
from pyspark.sql.types import StructType

from lakestar.operators.schema import align_to_schema, quoted
from lakestar.session import set_utc_time_zone, splits_of_at_most
from lakestar.sources.filesystem import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Placeholder partition value for unpartitioned tables.
UNPARTITIONED = "all"

# Makes the fact table, with its hashed keys, about 40 percent smaller than the default codec does.
COMPRESSION = "zstd"

# A partitioned write sorts the rows of each task, which can take up to twenty times their on-disk size in memory.
SORTED_SPLIT_BYTES = 32 * 1024 * 1024

# A run is at least RUN_ROWS rows of one partition within a chunk of ROWS_PER_CHUNK consecutive rows of a file.
ROWS_PER_CHUNK = 100_000
RUN_ROWS = 10_000

# Maximum number of run IDs to broadcast per write. Above this, all rows are shuffled instead.
MAX_RUNS = 2_000_000

Properties = Mapping[str, Any] | None


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Version 0 means the table has never been written."""

    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)


class Backlog(NamedTuple):
    """The ``rows`` of an append-only table that a consumer table has not processed yet, and their ``partitions``.

    ``earlier_rows`` returns the already processed rows of the same partitions.

    ``receipt`` is the checkpoint, which the consumer commits as table properties in the same write as its output.
    This gives exactly-once processing no matter where a job is interrupted. Overwriting the consumer without a
    checkpoint causes all rows to be reprocessed.
    """

    rows: DataFrame
    partitions: set[str]
    receipt: dict[str, int]
    earlier_rows: Callable[[], DataFrame]
    earlier_partitions: set[str]


class Table:
    """A path-based table, optionally partitioned by one date column.

    Every write can include ``properties``: small JSON values committed atomically with the data. Jobs record their
    progress in them so that they can restart safely.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = partition_by
        self._last_seen = Manifest()

    @property
    def partition_by(self) -> str | None:
        """The configured partition column, falling back to the one in the manifest."""
        return self._partition_by or self.manifest().partition_by

    def manifest(self) -> Manifest:
        """Return the latest manifest, found by exponential search and read only if newer than the cached one."""
        latest_version, step = self._last_seen.version, 1
        while step:
            if self._manifests.has(_manifest_name(latest_version + step)):
                latest_version = latest_version + step
                step = 2 * step
            else:
                step //= 2
        if latest_version > self._last_seen.version:
            self._last_seen = Manifest(
                **json.loads(self._manifests.read_text(_manifest_name(latest_version)))
            )
        return self._last_seen

    def exists(self) -> bool:
        """Return whether any write has been committed. Files left by a failed write are ignored."""
        return self.manifest().version > 0

    def properties(self) -> dict[str, Any]:
        """Return the table properties accumulated since the last overwrite."""
        return self.manifest().properties

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version. If ``partitions`` is given, all others are pruned before file listing."""
        manifest = self.manifest()
        folders = [
            folder
            for folder in manifest.folders
            if partitions is None or _parse_partition(folder) in partitions
        ]
        return self._scan(manifest, folders)

    def receipt(self) -> dict[str, int]:
        """Return the checkpoint properties for a consumer that has processed this table up to its current version."""
        return {self._receipt_name: self.manifest().version}

    def taken_by(self, consumer: "Table") -> int:
        """Return the last version of this table that ``consumer`` has checkpointed, or 0 if there is none."""
        return consumer.properties().get(self._receipt_name, 0)

    def backlog_of(self, consumer: "Table") -> Backlog:
        """Return the data appended to this table since the last checkpoint of ``consumer``."""
        manifest = self.manifest()
        consumed_version = self.taken_by(consumer)
        pending_folders = [
            folder
            for folder in manifest.folders
            if _parse_version(folder) > consumed_version
        ]
        partitions = set(map(_parse_partition, pending_folders))
        consumed_folders = [
            folder
            for folder in manifest.folders
            if _parse_version(folder) <= consumed_version
            and _parse_partition(folder) in partitions
        ]
        return Backlog(
            rows=self._scan(manifest, pending_folders),
            partitions=partitions,
            receipt={self._receipt_name: manifest.version},
            earlier_rows=lambda: self._scan(manifest, consumed_folders),
            earlier_partitions=set(map(_parse_partition, consumed_folders)),
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``. They are dates, so the result stays small."""
        return {
            partition
            for (partition,) in df.select(self._partition_name()).distinct().collect()
        }

    def changed_since(self, earlier: Manifest) -> set[str]:
        """Return the partitions that changed since an earlier version. All others have exactly the same files."""
        return set(
            map(_parse_partition, set(earlier.folders) ^ set(self.manifest().folders))
        )

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in ``partitions``, for any DataFrame with the partition column."""
        return self._partition_name().isin(sorted(partitions))

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that each partition gets a few well-sized files; skewed ones are split across tasks.

        Writes do this automatically. Callers that have already rebalanced at a cheaper point can pass ``clustered``.
        """
        partition_col = self.partition_by
        return df.hint("rebalance", partition_col) if partition_col else df

    def cluster_scan(self, df: DataFrame) -> DataFrame:
        """Like ``cluster``, but skip the shuffle for long runs of one partition in the source Parquet files.

        Runs are detected from row counts, so the input need not be sorted. The less sorted, the more rows are shuffled.
        """
        if not self.partition_by or (metadata := _row_position(df)) is None:
            return self.cluster(df)
        run_id = xxhash64(
            metadata["file_path"],
            floor(metadata["row_index"] / ROWS_PER_CHUNK),
            self.partition_by,
        )
        tagged_df = df.select("*", run_id.alias("_run"))
        runs_df = (
            tagged_df.groupBy("_run")
            .count()
            .filter(col("count") >= RUN_ROWS)
            .select("_run")
        )
        if not 0 < runs_df.count() <= MAX_RUNS:
            return self.cluster(df)
        clustered_df, unclustered_df = (
            tagged_df.join(broadcast(runs_df), "_run", how).drop("_run")
            for how in ("semi", "anti")
        )
        return clustered_df.union(self.cluster(unclustered_df))

    def overwrite(
        self,
        df: DataFrame,
        properties: Properties = None,
        evolve: bool = False,
        clustered: bool = False,
    ) -> None:
        """Replace all rows. Table columns missing from ``df`` become null; new columns require ``evolve``."""
        self._write(
            df,
            replace(self.manifest(), folders=[], properties={}),
            properties,
            evolve,
            clustered,
        )

    def append(
        self,
        df: DataFrame,
        properties: Properties = None,
        evolve: bool = False,
        clustered: bool = False,
    ) -> None:
        """Append rows to the table. ``evolve`` allows new columns, but not type changes."""
        self._write(df, self.manifest(), properties, evolve, clustered)

    def record(self, properties: Mapping[str, Any]) -> None:
        """Update table properties in a metadata-only commit."""
        current = self.manifest()
        self._publish(
            replace(
                current,
                version=current.version + 1,
                properties={**current.properties, **properties},
            )
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        properties: Properties = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any that end up empty. Other partitions are preserved."""
        current = self.manifest()
        retained_folders = [
            folder
            for folder in current.folders
            if _parse_partition(folder) not in partitions
        ]
        self._write(
            df,
            replace(current, folders=retained_folders),
            properties,
            clustered=clustered,
        )

    def retired_folders(self) -> list[str]:
        """List directories from superseded or failed writes, for the platform's retention job to delete between runs."""
        manifest = self.manifest()
        write_dirs = Folder(self.spark, f"{self.path}/data").names("write=*")
        active_write_dirs = {folder.split("/")[0] for folder in manifest.folders}
        existing_folders = {
            folder
            for write_dir in active_write_dirs
            for folder in self._folders_of(write_dir, manifest.partition_by)
        }
        unreferenced_folders = (set(write_dirs) - active_write_dirs) | (
            existing_folders - set(manifest.folders)
        )
        return [f"{self.path}/data/{folder}" for folder in sorted(unreferenced_folders)]

    @cached_property
    def _manifests(self) -> Folder:
        return Folder(self.spark, f"{self.path}/manifests")

    @property
    def _receipt_name(self) -> str:
        return f"{self.path.rsplit('/', 1)[-1]}_version"

    def _partition_name(self) -> Column:
        if not self.partition_by:
            return lit(UNPARTITIONED)
        return expr(
            f"coalesce(cast({quoted(self.partition_by)} AS string), '{NULL_PARTITION}')"
        )

    def _scan(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        set_utc_time_zone(self.spark)
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders)).to(
            schema
        )

    def _write(
        self,
        df: DataFrame,
        base_manifest: Manifest,
        properties: Properties,
        evolve: bool = False,
        clustered: bool = False,
    ) -> None:
        partition_by = self._partition_by or base_manifest.partition_by
        if base_manifest.folders and base_manifest.partition_by != partition_by:
            raise ValueError(
                f"only an overwrite can change how {self.path} is partitioned"
            )
        if base_manifest.schema is not None:
            df = align_to_schema(df, StructType.fromJson(base_manifest.schema), evolve)
        write_dir = f"write={base_manifest.version + 1:010d}-{uuid4().hex}"
        clustered_df = df if clustered else self.cluster(df)
        with (
            splits_of_at_most(self.spark, SORTED_SPLIT_BYTES)
            if partition_by
            else nullcontext()
        ):
            clustered_df.write.parquet(
                f"{self.path}/data/{write_dir}",
                partitionBy=partition_by,
                compression=COMPRESSION,
            )
        self._publish(
            Manifest(
                version=base_manifest.version + 1,
                schema=df.schema.toNullable().jsonValue(),
                partition_by=partition_by,
                folders=[
                    *base_manifest.folders,
                    *self._folders_of(write_dir, partition_by),
                ],
                properties={**base_manifest.properties, **(properties or {})},
            )
        )

    def _folders_of(self, write_dir: str, partition_by: str | None) -> list[str]:
        if not partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in Folder(self.spark, f"{self.path}/data/{write_dir}").names("*=*")
        ]

    def _publish(self, manifest: Manifest) -> None:
        self._manifests.publish_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )


def _row_position(df: DataFrame) -> Column | None:
    """Return the ``_metadata`` column with ``file_path`` and ``row_index``, or None if ``df`` does not expose them."""
    try:
        metadata = df.metadataColumn("_metadata")
        return (
            metadata
            if "row_index" in df.select(metadata).schema[0].dataType.names
            else None
        )
    except AnalysisException:
        return None


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("write=").split("-")[0])


def _parse_partition(folder: str) -> str:
    return folder.rsplit("=", 1)[1] if "/" in folder else UNPARTITIONED
