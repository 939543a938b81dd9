"""Test helpers for inspecting job writes, query plans and shuffle metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from lakestar.sources.tables import Table


def count_written_rows(table: Table) -> int:
    """Count the rows in all Parquet files under the table path, including earlier writes."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(table.path).rglob("*.parquet")
    )


@contextmanager
def frames_written() -> Iterator[list[DataFrame]]:
    """Capture DataFrames written as Parquet within the context, including intermediate results."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(self: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(self._df)
        original_write(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield written_dfs


def physical_plan(df: DataFrame) -> str:
    """Return Spark's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count rows written by shuffles with ``column``, top-level or nested."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    nodes, rows_by_exchange = [plan], {}
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "Exchange" and column in node.schema().catalogString():
            rows_by_exchange[node.id()] = (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(index) for index in range(node.children().size())
            )
    return sum(rows_by_exchange.values())
