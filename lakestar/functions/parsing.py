"""Strict parsers for raw text input. Malformed values become null and never fail the job.

A plain cast is too permissive: it accepts ``Infinity`` and ``12d`` as numbers, and ``2025`` as a timestamp.
"""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_entries,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_OF_DAY_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d++)?"

# Timestamp formats for CSV input, JSON input, and any table (including exports), respectively.
SQL_TIMESTAMP_PATTERN = f"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}"
LOCAL_TIMESTAMP_PATTERN = f"{DATE_PATTERN}[ T]{TIME_OF_DAY_PATTERN}"
ANY_TIMESTAMP_PATTERN = rf"{LOCAL_TIMESTAMP_PATTERN}(?:Z|[+-]\d\d:\d\d)?"

CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# One bit flag per type that a string can be parsed as, narrowest first.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}

# JSON value types, keyed by their one-character code in ``json_member_tags``.
JSON_KINDS = {
    "n": "null",
    "t": "boolean",
    "0": "number",
    "'": "string",
    "[": "array",
    "{": "object",
}


def has_text(line: Column) -> Column:
    """Return true unless the line is null or blank."""
    return line.rlike(r"\S")


def parse_double(text: Column) -> Column:
    """Parse a decimal number or ``NaN``, ignoring surrounding spaces."""
    # Anything else the cast accepts ends in a letter or is hexadecimal. These checks are much cheaper than a regex.
    trimmed = trim(text)
    is_decimal = (
        substring(trimmed, -1, 1).between(".", "9")
        & ~text.contains("x")
        & ~text.contains("X")
    )
    return when(is_decimal | (trimmed == "NaN"), text).try_cast("double")


def parse_int(text: Column) -> Column:
    """Parse a decimal number as a 32-bit integer, truncating any fraction and ignoring surrounding spaces."""
    return parse_double(text).try_cast("int")


def parse_timestamp(text: Column, pattern: str = SQL_TIMESTAMP_PATTERN) -> Column:
    """Parse a valid timestamp that matches the regex ``pattern``, ignoring surrounding spaces."""
    return when(text.rlike(rf"\A *+{pattern} *+\z"), text).try_cast("timestamp")


def parse_as(
    text: Column, data_type: str, timestamp_pattern: str = SQL_TIMESTAMP_PATTERN
) -> Column:
    """Parse text as ``int``, ``double`` or ``timestamp``. For ``string``, return it unchanged."""
    if data_type == "string":
        return text
    if data_type == "timestamp":
        return parse_timestamp(text, timestamp_pattern)
    return {"int": parse_int, "double": parse_double}[data_type](text)


def compatible_type_mask(text: Column) -> Column:
    """Return the ``TYPE_BITS`` mask of all types that represent the text losslessly, ignoring surrounding spaces."""
    int_bit, bigint_bit, double_bit, timestamp_bit = TYPE_BITS.values()
    return (
        when(
            text.contains(":"),
            when(parse_timestamp(text).isNull(), 0).otherwise(timestamp_bit),
        )
        .when(parse_double(text).isNull(), 0)
        .when(text.contains(".") | text.try_cast("bigint").isNull(), double_bit)
        .when(text.try_cast("int").isNull(), bigint_bit + double_bit)
        .otherwise(int_bit + bigint_bit + double_bit)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a ``TYPE_BITS`` mask, or ``string`` if no bit is set."""
    type_names = (
        when(type_mask.bitwiseAND(bit) > 0, name) for name, bit in TYPE_BITS.items()
    )
    return coalesce(*type_names, lit("string"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array, preserving quotes."""
    return regexp_extract_all(concat(lit(","), line), lit(CSV_FIELD_PATTERN))


def unquote_csv(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)


def json_members(line: Column, verbatim: Collection[str] = ()) -> Column:
    """Return a line's top-level ``(key, value)`` pairs in order, or null unless it is exactly one JSON object.

    Duplicate keys are preserved. Strings are unquoted, nulls stay null, and other values are returned as JSON text.
    The parser reformats numbers, except under the keys in ``verbatim``, which are matched case-insensitively.
    """
    # from_json ignores content after the first value. Wrapping the line in an array with a trailing sentinel forces a
    # full parse. The sentinel is the line's own hash, so the input cannot forge it.
    sentinel = xxhash64(line).cast("string")
    if verbatim:
        line = regexp_replace(
            line,
            rf'("(?i:{"|".join(verbatim)})"\s*+:\s*+)({JSON_NUMBER_PATTERN})',
            '$1"$2"',
        )
    wrapped = concat(lit("["), line, lit(',{"seal":"'), sentinel, lit('"}]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = array(from_json(wrapped, "array<map<string,string>>", strict_options))
    return map_entries(
        get(
            get(
                F.filter(parsed, lambda elements: get(elements, 1)["seal"] == sentinel),
                0,
            ),
            0,
        )
    )


def json_member_tags(line: Column) -> Column:
    """Return a tag per distinct top-level key and value type, or null unless the line is exactly one JSON object.

    Each tag is a short string, which is cheap to count. Decode it with ``describe_json_tag``.
    """
    # Prefix every string with an apostrophe to distinguish "2" from 2 after the parser strips the quotes.
    marked_line = regexp_replace(line, JSON_STRING_PATTERN, "\"'$1")

    def build_tag(member: Column) -> Column:
        first_char = coalesce(substring(member["value"], 1, 1), lit("n"))
        return concat(
            translate(first_char, "f-123456789", "t0000000000"), member["key"]
        )

    return array_distinct(transform(json_members(marked_line), build_tag))


def describe_json_tag(tag: Column) -> tuple[Column, Column]:
    """Decode a tag from ``json_member_tags`` into its key and value type."""
    type_by_code = map_from_arrays(
        lit(list(JSON_KINDS)), lit(list(JSON_KINDS.values()))
    )
    return substr(tag, lit(3)), type_by_code[substring(tag, 1, 1)]


def fold_case(name: Column, lower_case_names: Collection[str]) -> Column:
    """Lowercase the ASCII letters in a key, with a fast path for the known ``lower_case_names``."""
    return when(name.isin(*lower_case_names), name).otherwise(
        translate(name, ascii_uppercase, ascii_lowercase)
    )
