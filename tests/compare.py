"""Compare Spark results against DuckDB SQL results by schema and content, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakestar.definitions import load_sql_definition


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def expected_sql_table(data_dir: str, name: str) -> pa.Table:
    """Run the SQL definition ``name`` against ``data_dir`` and return an Arrow table."""
    return run_sql(data_dir, load_sql_definition(name))


def expected_sql_frame(data_dir: str, name: str) -> pd.DataFrame:
    """Run the SQL definition ``name`` against ``data_dir`` and return a pandas DataFrame."""
    return expected_sql_table(data_dir, name).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the schemas and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order affects rounding. Null and NaN are distinct.
    """
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- expected ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_equal_cells(actual[name], expected[name]))[:3]
        assert (
            not mismatches.size
        ), f"{name}: {actual.take(mismatches).to_pylist()}\nexpected {expected.take(mismatches).to_pylist()}"


def as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with a normalized schema: nullable columns and timezone-naive timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def as_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame with timezone-naive timestamps."""
    return as_arrow(df).to_pandas()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = as_arrow(data)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _equal_cells(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return nulls_match & np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
