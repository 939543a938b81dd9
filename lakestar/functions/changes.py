"""Change detection between two versions of a row."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when


def describe_change(
    old: Column, new: Column, fields: Collection[str]
) -> tuple[Column, Column]:
    """Return ``change_type`` and ``changed_columns`` for two unequal structs. A null struct means the row is absent.

    ``changed_columns`` is only set for updates, as a sorted, comma-separated list of the ``fields`` that differ.
    """
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_cols = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in sorted(fields))
    )
    return change_type.alias("change_type"), when(
        change_type == "update", changed_cols
    ).alias("changed_columns")
