"""Tables stored as plain directories that other tools can read and write, in any Spark format that preserves types.

ORC cannot represent fractional timestamps in the last second of 1969 and reads them back one second late.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lakestar.operators.schema import align_to_schema, cast_ntz_to_utc
from lakestar.session import set_utc_time_zone
from lakestar.sources.exports import VERSIONED_FORMATS
from lakestar.sources.filesystem import Folder
from lakestar.sources.tables import Properties

UNTYPED_FORMATS = ("csv", "json", "text", "xml")


class PlainTable:
    """A table without a manifest. It supports reads and overwrites, but cannot record job progress."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str,
        partition_by: str | None = None,
    ):
        if file_format in UNTYPED_FORMATS:
            raise ValueError(f"{file_format} files do not keep the types of a table")
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.partition_by = partition_by
        self._parent_path, self._name = path.rsplit("/", 1)

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return Folder(self.spark, self._parent_path).has(self._name)

    def properties(self) -> dict:
        """Return an empty dict. Properties are not stored, so a restarted refresh reruns every stage."""
        return {}

    def receipt(self) -> dict:
        """Return an empty checkpoint, as plain tables do not support appends."""
        return {}

    def read(self) -> DataFrame:
        """Read the table with the standard reader for its format."""
        set_utc_time_zone(self.spark)
        return cast_ntz_to_utc(self.spark.read.load(self.path, self.file_format))

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column so that each partition gets a few well-sized files."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    cluster_scan = cluster

    def overwrite(
        self,
        df: DataFrame,
        properties: Properties = None,
        evolve: bool = False,
        clustered: bool = False,
    ) -> None:
        """Replace all rows, with the same schema evolution rules as ``Table.overwrite``. ``properties`` is ignored.

        Unversioned formats are written to a sibling staging directory and then renamed into place, so a failed write
        leaves the table unchanged. The previous directory is retained and listed by ``retired_folders``.
        """
        if self.exists():
            df = align_to_schema(df, self.read().schema, evolve)
        clustered_df = df if clustered else self.cluster(df)
        if self.file_format in VERSIONED_FORMATS:
            clustered_df.write.save(
                self.path,
                self.file_format,
                "overwrite",
                self.partition_by,
                mergeSchema=evolve,
            )
            return
        parent = Folder(self.spark, self._parent_path)
        temp_prefix = f"_{self._name}-{uuid4().hex}"
        clustered_df.write.save(
            f"{self._parent_path}/{temp_prefix}-new",
            self.file_format,
            partitionBy=self.partition_by,
        )
        if parent.has(self._name):
            parent.rename(self._name, f"{temp_prefix}-old")
        parent.rename(f"{temp_prefix}-new", self._name)

    def retired_folders(self) -> list[str]:
        """List directories from superseded or failed writes, for the platform's retention job to delete between runs."""
        names = Folder(self.spark, self._parent_path).names(f"_{self._name}-*")
        return [f"{self._parent_path}/{name}" for name in names]
