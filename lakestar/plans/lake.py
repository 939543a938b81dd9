"""Table layout of the data lake under a base folder."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakestar.plans.merge import KeyedTable
from lakestar.sources.plain import PlainTable
from lakestar.sources.scratch import create_scratch_folder
from lakestar.sources.tables import Table
from lakestar.specs import TRIP_KEY


class Lake:
    """The six bronze, silver and gold tables under ``base_folder``.

    Without a base folder, tables are stored in shared scratch space for the lifetime of the application. ``by_date``
    partitions the three trip tables by ``trip_date``, which costs a shuffle per write but enables partition pruning
    for loads and reads.

    With a ``layer_format`` such as ``orc``, ``parquet`` or ``delta``, every table is a plain directory in that format,
    which other tools can read and write directly. Such a lake supports full refreshes but not merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_folder: str | None = None,
        by_date: bool = False,
        layer_format: str | None = None,
    ):
        self.spark = spark
        self.layer_format = layer_format
        self.base_folder = (base_folder or create_scratch_folder(spark, "lake")).rstrip(
            "/"
        )
        trip_partition_column = "trip_date" if by_date else None
        self.bronze_trips = self.table("bronze/trips", trip_partition_column)
        self.bronze_locations = self.table("bronze/locations")
        self.silver_trips = self.table("silver/trips", trip_partition_column, TRIP_KEY)
        self.silver_locations = self.table("silver/locations")
        self.dim_location = self.table("gold/dim_location")
        self.fact_trip = self.table("gold/fact_trip", trip_partition_column, TRIP_KEY)

    def table(
        self, name: str, partition_by: str | None = None, key: Sequence[str] = ()
    ) -> Table | PlainTable:
        """Return the table at path ``name``, relative to the base folder. Tables with a ``key`` support merges."""
        path = f"{self.base_folder}/{name}"
        if self.layer_format:
            return PlainTable(self.spark, path, self.layer_format, partition_by)
        return (
            KeyedTable(self.spark, path, key, partition_by)
            if key
            else Table(self.spark, path, partition_by)
        )

    def stored_table(self, name: str) -> Table | PlainTable:
        """Return an existing table with the partitioning and key it was written with."""
        return self.table(name, key=self.table(name).properties().get("key", ()))

    def require_mergeable(self) -> None:
        """Raise ``ValueError`` if the lake uses plain tables, which cannot track merge progress."""
        if self.layer_format:
            raise ValueError(
                f"a lake of plain {self.layer_format} tables can only be refreshed"
            )
