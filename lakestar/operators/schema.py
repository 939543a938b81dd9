"""Conform DataFrames to a declared or stored schema. Columns are always matched by name, case-insensitively.

Wide projections use SQL expression strings, which need one JVM call per column instead of a dozen.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    raise_error,
    transform,
    when,
)
from pyspark.sql.types import StructType

from lakestar.functions.parsing import ANY_TIMESTAMP_PATTERN, parse_as
from lakestar.specs import Field

PARSED_TYPES = ("int", "double", "timestamp")


class SchemaError(ValueError):
    """Raised on a schema mismatch. ``columns`` lists the offending columns, lowercased and sorted."""

    def __init__(self, message: str, columns: Collection[str]):
        self.columns = sorted(name.lower() for name in columns)
        super().__init__(f"{message}: {', '.join(self.columns)}")


def enforce_schema(
    df: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[str] = (),
    optional: Collection[str] = (),
) -> DataFrame:
    """Rename and cast the declared fields, pass ``keep`` through and drop every other column.

    Values that cannot be cast become null, and strings are parsed the same way as in text source files. A missing
    column raises ``SchemaError`` unless its field is listed in ``optional``, in which case it is filled with nulls.
    """
    source_cols = {name.lower(): quoted(name) for name in df.columns}
    missing = [
        field.source
        for field in fields
        if field.source.lower() not in source_cols and field.name not in optional
    ]
    if missing:
        raise SchemaError("the input lacks required columns", missing)
    cast_exprs = (
        f"try_cast({source_cols.get(field.source.lower(), 'NULL')} AS {field.type}) AS {quoted(field.name)}"
        for field in fields
    )
    return parse_string_columns(df, fields).selectExpr(*cast_exprs, *map(quoted, keep))


def parse_string_columns(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse string columns into the types declared in ``fields``. Column names and other columns are unchanged."""
    string_cols = {
        name.lower(): name for name, data_type in df.dtypes if data_type == "string"
    }
    parsed = {
        name: parse_as(col(quoted(name)), field.type, ANY_TIMESTAMP_PATTERN)
        for field in fields
        if field.type in PARSED_TYPES
        and (name := string_cols.get(field.source.lower()))
    }
    return with_columns_unfused(df, parsed) if parsed else df


def align_to_schema(
    df: DataFrame, target_schema: StructType, evolve: bool = False
) -> DataFrame:
    """Align the columns of ``df`` to a stored table's schema, filling missing columns with nulls.

    With ``evolve``, new columns are appended and type changes are accepted. Otherwise, both raise ``SchemaError``.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    target_fields = {field.name.lower(): field for field in target_schema}
    new_cols = [
        field.name for key, field in source_fields.items() if key not in target_fields
    ]
    if not evolve:
        if new_cols:
            raise SchemaError("the table does not have the columns", new_cols)
        common_cols = source_fields.keys() & target_fields.keys()
        type_mismatches = [
            key
            for key in common_cols
            if source_fields[key].dataType.simpleString()
            != target_fields[key].dataType.simpleString()
        ]
        if type_mismatches:
            raise SchemaError(
                "the table has other types in the columns", type_mismatches
            )
    null_cols = {
        field.name: lit(None).cast(field.dataType)
        for key, field in target_fields.items()
        if key not in source_fields
    }
    projection = (
        f"{quoted(source_fields.get(key, field).name)} AS {quoted(field.name)}"
        for key, field in target_fields.items()
    )
    return df.withColumns(null_cols).selectExpr(*projection, *map(quoted, new_cols))


def cast_to_stored_types(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast columns to a stored table's types so the rows can be appended to it.

    The write fails if any value cannot be cast losslessly.
    """
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in target_schema
    }
    casts = {}
    for name, source_type in df.dtypes:
        value = col(quoted(name))
        target_type = target_types.get(name.lower(), source_type)
        if target_type != source_type:
            is_lossless = (
                value.try_cast(target_type).try_cast(source_type).eqNullSafe(value)
            )
            cast_error = raise_error(
                f"a value of {name} does not fit the stored type {target_type}"
            )
            casts[name] = when(is_lossless, value.try_cast(target_type)).otherwise(
                cast_error
            )
    return df.withColumns(casts)


def with_columns_unfused(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Apply ``withColumns`` without whole-stage codegen, for many long expressions such as per-field parsers.

    Whole-stage code generation would fuse them into one very large method, which runs at about half the speed. Passing
    one value through a higher-order function makes Spark compile the projection into many small methods instead.
    """
    name, last_expr = list(columns.items())[-1]
    return df.withColumns(
        {**columns, name: get(transform(array(last_expr), lambda value: value), 0)}
    )


def column_difference(
    names: Collection[str], other_names: Collection[str]
) -> list[str]:
    """Return the column ``names`` that are not in ``other_names``, lowercased and sorted."""
    return sorted(
        {name.lower() for name in names} - {name.lower() for name in other_names}
    )


def cast_ntz_to_utc(df: DataFrame) -> DataFrame:
    """Cast every ``timestamp_ntz`` column to ``timestamp_ltz``, as required for time arithmetic."""
    ntz_cols = [name for name, data_type in df.dtypes if data_type == "timestamp_ntz"]
    return df.withColumns(
        {name: expr(f"cast({quoted(name)} AS timestamp_ltz)") for name in ntz_cols}
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"
