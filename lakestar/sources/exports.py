"""Export data to downstream systems in any format that the Spark installation can write."""

from pyspark.sql import DataFrame

from lakestar.sources.files import CSV_DIALECT

WRITE_OPTIONS = {"csv": {**CSV_DIALECT, "header": "true"}}

# Formats with native atomic overwrite and version history.
VERSIONED_FORMATS = ("delta",)


def export(
    df: DataFrame, path: str, file_format: str = "parquet", evolve: bool = False
) -> None:
    """Write ``df`` to ``path``.

    An existing Delta table is overwritten as a new version; set ``evolve`` to allow new columns. Other formats are
    never overwritten, so the path must not exist.
    """
    writer = df.write.format(file_format).options(**WRITE_OPTIONS.get(file_format, {}))
    if file_format in VERSIONED_FORMATS:
        writer = writer.mode("overwrite").option("mergeSchema", evolve)
    writer.save(path)
