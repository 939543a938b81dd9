"""Merge-on-read upserts and deletes, whose cost scales with the size of the change rather than the table.

Each batch appends rows with new keys and writes updates and tombstones to a patch stored alongside the table. Reads
apply the patches to the base rows with an anti join, until a separate compaction step merges them into the table.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from lakestar.operators.dedup import keep_latest, split_duplicate_candidates
from lakestar.operators.schema import align_to_schema
from lakestar.operators.sieve import semi_join_keys, anti_join_keys
from lakestar.sources.filesystem import Folder
from lakestar.sources.tables import COMPRESSION, Backlog, Manifest, Properties, Table

# Values of the ``change`` column. INSERT is only valid for keys the table has never held; REPLACE is valid for any key.
INSERT = "insert"
REPLACE = "replace"
REMOVE = "remove"

# Compact automatically at this many patches to bound the read overhead caused by streaming writes.
MOST_PATCHES = 32


class KeyedTable(Table):
    """A table with one row per ``key``. Key columns must be non-null and must determine the partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, partition_by)
        self.key = list(key)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows with all patches applied."""
        base_df = super().read(partitions)
        if not self._patch_names():
            return base_df
        patches = (
            self._patches()
            if partitions is None
            else self._patches().filter(self.in_partitions(partitions))
        )
        unchanged = anti_join_keys(base_df, patches.select(*self.key))
        deduplicate = partial(keep_latest, key=self.key, version=["patch"])
        unique, latest = split_duplicate_candidates(
            patches, self.key, patches.count(), deduplicate
        )
        upserts = unique.unionByName(latest).filter(col("change") != REMOVE)
        return upserts.select(*base_df.columns).unionByName(unchanged)

    def merge(
        self,
        changes: DataFrame,
        properties: Properties = None,
        may_insert: bool = True,
        clustered: bool = False,
    ) -> None:
        """Atomically apply ``changes``, which must have unique keys and a ``change`` column giving the operation.

        ``changes`` is read twice when ``may_insert`` is true. If the table does not exist, it is created from them.
        """
        if not self.exists():
            self.overwrite(
                changes.filter(col("change") != REMOVE).drop("change"),
                properties,
                clustered=clustered,
            )
            return
        existing_patches = self._patch_names()
        patch_name = uuid4().hex
        patch = changes.filter(col("change") != INSERT) if may_insert else changes
        versioned_patch = align_to_schema(
            patch.withColumn("patch", lit(len(existing_patches))), self._patch_schema()
        )
        versioned_patch.write.parquet(
            f"{self.path}/patches/{patch_name}", compression=COMPRESSION
        )
        new_properties = {
            **(properties or {}),
            "patches": [*existing_patches, patch_name],
            "key": self.key,
        }
        if may_insert:
            self.append(
                changes.filter(col("change") == INSERT).drop("change"),
                new_properties,
                clustered=clustered,
            )
        else:
            self.record(new_properties)
        if len(existing_patches) + 1 >= MOST_PATCHES:
            self.fold()

    def changed_since(self, earlier: Manifest) -> set[str]:
        """Return the partitions changed since ``earlier``, including those of patches found in only one version."""
        names = set(earlier.properties.get("patches", [])) ^ set(self._patch_names())
        return super().changed_since(earlier) | (
            self.partitions_of(self._patches(names)) if names else set()
        )

    def fold(self) -> None:
        """Compact the table by rewriting patched partitions, so that reads become plain scans again."""
        if self._patch_names():
            partitions = self.partitions_of(self._patches())
            super().replace_partitions(
                self.read(partitions), partitions, {"patches": []}
            )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        properties: Properties = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite whole partitions, compacting first so that old patches are not applied to the new rows."""
        self.fold()
        super().replace_partitions(df, partitions, properties, clustered)

    def retired_folders(self) -> list[str]:
        """Return unreferenced folders, including patches that were already compacted or never committed."""
        unused = set(Folder(self.spark, f"{self.path}/patches").names("*")) - set(
            self._patch_names()
        )
        return [
            *super().retired_folders(),
            *(f"{self.path}/patches/{name}" for name in sorted(unused)),
        ]

    def _patch_names(self) -> list[str]:
        return self.properties().get("patches", [])

    def _patch_schema(self) -> StructType:
        return (
            StructType.fromJson(self.manifest().schema)
            .add("change", "string")
            .add("patch", "integer")
        )

    def _patches(self, names: Collection[str] = ()) -> DataFrame:
        paths = (f"{self.path}/patches/{name}" for name in names or self._patch_names())
        return self.spark.read.schema(self._patch_schema()).parquet(*paths)


def label_changes(rows: DataFrame, stays: Column, is_new: Column) -> DataFrame:
    """Add a ``change`` column with each row's operation. New keys that fail ``stays`` are no-ops and are dropped."""
    change_type = (
        when(stays & is_new, INSERT).when(stays, REPLACE).when(~is_new, REMOVE)
    )
    return rows.withColumn("change", change_type).filter("change IS NOT NULL")


def with_earlier_key_matches(
    log_table: Table,
    backlog: Backlog,
    prepare: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
) -> DataFrame:
    """Return a log table's pending rows plus its earlier rows with matching keys, flagged as ``is_earlier``.

    ``prepare`` derives the key columns from stored rows. Only keys in partitions that already had data are looked up.
    The history is scanned, but at most the rows that may match one of those keys are shuffled.
    """
    pending = prepare(backlog.rows).withColumn("is_earlier", lit(False))
    if not backlog.earlier_partitions:
        return pending
    late_keys = prepare(
        backlog.rows.filter(log_table.in_partitions(backlog.earlier_partitions))
    ).select(*key)
    earlier_matches = semi_join_keys(prepare(backlog.earlier_rows()), late_keys)
    return pending.unionByName(earlier_matches.withColumn("is_earlier", lit(True)))
