"""Hashed surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, sha2

KEY_SEPARATOR = "||"


def surrogate_key(*columns: str, separator: str = KEY_SEPARATOR) -> Column:
    """Return the SHA-256 of the columns, cast to string and joined by ``separator``, as 64 lowercase hex digits.

    Hashing needs no sequence or lookup, so independent loads produce the same key. Timestamps are formatted as
    ``yyyy-MM-dd HH:mm:ss`` plus any fractional seconds without trailing zeros. The columns must not be null: nulls are
    skipped, so ``(a, null, b)`` would collide with ``(a, b)``.
    """
    return sha2(
        concat_ws(separator, *(col(name).cast("string") for name in columns)), 256
    )
