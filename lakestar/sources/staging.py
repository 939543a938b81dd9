"""Stage archived source data as the text files that the loaders read. No row is added, dropped or changed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    lit,
    replace,
    substr,
    url_decode,
    url_encode,
    when,
)

from lakestar.sources.files import CSV_DIALECT
from lakestar.sources.scratch import create_scratch_folder

LINES_PER_PART = 500_000

# Prevents partition type inference from reading ``delivery=007`` as the integer 7.
DELIVERY_PREFIX = "file-"

# Replaces the percent signs in a URL-encoded name. Spark would escape them again, making the directory name too long.
ESCAPE = "~"


def stage_as_csv(df: DataFrame) -> str:
    """Write ``df`` as UTF-8 CSV with a header and quoted fields, and return the output directory."""
    path = f"{create_scratch_folder(df.sparkSession, 'landing')}/csv"
    df.write.options(**CSV_DIALECT).csv(path, header=True, quoteAll=True)
    return path


def stage_lines(
    lines_df: DataFrame, has_header: bool, lines_per_part: int = LINES_PER_PART
) -> str:
    """Rebuild text files from rows of ``file_name``, ``line_no`` and ``line_text``, and return the output directory.

    Each source file becomes a partition ``delivery=file-<URL-encoded name>``. Large files are split into parts for
    parallelism; with ``has_header``, every part starts with line 1 of its source file.
    """
    encoded_name = replace(url_encode("file_name"), lit("%"), lit(ESCAPE))
    parts_df = lines_df.select(
        concat(lit(DELIVERY_PREFIX), encoded_name).alias("delivery"),
        floor(col("line_no") / lines_per_part).alias("part"),
        "line_no",
        "line_text",
    )
    if has_header:
        parts_df = _repeat_headers(parts_df)
    path = f"{create_scratch_folder(lines_df.sparkSession, 'landing')}/lines"
    sorted_df = parts_df.repartition("delivery", "part").sortWithinPartitions(
        "delivery", "part", "line_no"
    )
    sorted_df.drop("line_no").write.partitionBy("delivery", "part").text(path)
    return path


def delivered_file_name(df: DataFrame) -> Column:
    """Return the source file name for each row of a file scan, whether or not ``stage_lines`` wrote the files."""
    if "delivery" not in df.columns:
        return col("_metadata.file_name")
    encoded_name = substr("delivery", lit(len(DELIVERY_PREFIX) + 1))
    return url_decode(replace(encoded_name, lit(ESCAPE), lit("%")))


def _repeat_headers(parts_df: DataFrame) -> DataFrame:
    is_header = col("line_no") == 1
    files_df = parts_df.groupBy("delivery").agg(
        collect_set("part").alias("parts"),
        F.min(when(is_header & col("line_text").rlike(r"\S"), col("line_text"))).alias(
            "header"
        ),
    )
    # CSV readers skip a blank first line and would then treat the first record as the header.
    header = coalesce("header", lit('""'))
    headers_df = files_df.select(
        "delivery", explode("parts").alias("part"), header.alias("line_text")
    )
    # Headers get a null line_no, which sorts first.
    return parts_df.filter(~is_header).unionByName(headers_df, allowMissingColumns=True)
