"""Tests for the column functions. All malformed inputs are synthetic."""

import csv
import re
from datetime import datetime
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, transform

from lakestar.functions import parsing
from lakestar.functions.keys import surrogate_key
from lakestar.functions.numbers import ceil_div, log_scale_bucket
from lakestar.functions.times import minutes_between
from lakestar.operators.schema import enforce_schema
from lakestar.plans.instants import convert_trip_times
from lakestar.specs import DROPOFF, PICKUP, TRIPS
from tests.rows import make_df, trip, values


def apply_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, input {data_type}")
    return [
        result
        for _, result in sorted(df.select("place", function(col("input"))).collect())
    ]


def test_parse_double_accepts_only_decimal_numbers_and_nan(spark):
    decimal_pattern = re.compile(
        r" *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *", re.ASCII
    )
    inputs = ["".join(chars) for chars in product(["", *"01.-+e, /dxp"], repeat=4)]
    inputs += [
        "NaN",
        " NaN ",
        "nan",
        "-NaN",
        "Infinity",
        "-inf",
        "0x1p3",
        "0X1P3",
        "1f",
        "$14.20",
        "１２",
    ]
    for text, parsed in zip(
        inputs, apply_column_function(spark, parsing.parse_double, inputs)
    ):
        assert repr(parsed) == repr(
            float(text) if decimal_pattern.fullmatch(text) else None
        ), text


def test_parse_int_truncates_fractions_and_rejects_int32_overflow(spark):
    inputs = ["2.0", " -2.9 ", "2147483647", "2147483648", "NaN", "two", None]
    assert apply_column_function(spark, parsing.parse_int, inputs) == [
        2,
        -2,
        2147483647,
        None,
        None,
        None,
        None,
    ]


def test_infers_narrowest_type_for_each_string(spark):
    expected = {
        " +7 ": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        "2.0": "double",
        "NaN": "double",
        "2024-02-29 23:59:59.5": "timestamp",
        "2025-02-29 23:59:59": "string",
        "2025-11-05": "string",
        "N/A": "string",
    }
    types = apply_column_function(
        spark,
        lambda text: parsing.narrowest_type(parsing.compatible_type_mask(text)),
        expected,
    )
    assert dict(zip(expected, types)) == expected


def test_csv_parsing_matches_standard_library(spark):
    lines = [
        "a,b",
        ",",
        '"a,b",c',
        '"say ""x""",',
        ' a ,"",é',
        "x" * 50_000 + ',"' + '""' * 20_000 + '"',
    ]
    fields = apply_column_function(
        spark,
        lambda line: transform(parsing.csv_fields(line), parsing.unquote_csv),
        lines,
    )
    assert fields == list(csv.reader(lines))


def test_json_members_requires_single_complete_object(spark):
    lines = [
        '{"a": 1, "a": "x", "b": null}',
        "{}",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        "[{}]",
        "null",
    ]
    lines += ['{"a": 7},null] junk', '{"a": 7},{"seal": "1"}] junk']
    assert apply_column_function(spark, parsing.json_members, lines) == [
        [("a", "1"), ("a", "x"), ("b", None)],
        [],
        *[None] * 7,
    ]


def test_json_members_preserves_number_format_for_verbatim_keys(spark):
    literals = ["2.50", "1e2", "12345678.0", "-0"]
    lines = [
        f'{{"ID" : {value}, "b": "\\"id\\": 1"}}' for value in (*literals, "01", "1.")
    ]
    members = apply_column_function(
        spark, lambda line: parsing.json_members(line, verbatim=["id"]), lines
    )
    assert members == [
        *([("ID", value), ("b", '"id": 1')] for value in literals),
        None,
        None,
    ]


def test_surrogate_key_formats_timestamps_without_trailing_zeros(spark):
    keyed_df = make_df(spark, [trip(0.25, 59.75)]).withColumn(
        "key", surrogate_key("vendorid", PICKUP, DROPOFF)
    )
    assert values(keyed_df, "key") == [
        sha256(b"1||2025-11-05 12:00:00.25||2025-11-05 12:01:00").hexdigest()
    ]


@pytest.mark.parametrize(
    "pickup", [datetime(2025, 1, 1), datetime(1969, 12, 31, 23, 59, 30)]
)
def test_minutes_between_floors_timestamps_before_subtracting(spark, pickup):
    df = make_df(spark, [trip(pickup.replace(microsecond=900_000), 59.2)])
    assert df.select(minutes_between(PICKUP, DROPOFF)).first()[0] == 1.0


def test_elapsed_durations_across_both_dst_transitions(spark):
    rows = [
        trip(datetime(2025, 3, 9, 1, 50), 4800),
        trip(datetime(2025, 11, 2, 1, 50), -2400),
    ]
    rows.append(trip(datetime(2025, 11, 2, 0, 30), 9000))
    converted_df = convert_trip_times(
        enforce_schema(make_df(spark, rows), TRIPS.fields)
    )
    assert values(converted_df, "wall_minutes", "true_minutes") == [
        (-40.0, 20.0),
        (80.0, 20.0),
        (150.0, 210.0),
    ]


def test_ceil_div_is_exact_beyond_double_precision(spark):
    assert apply_column_function(
        spark, lambda n: ceil_div(n, lit(10)), [0, 10, 10**18 + 1], "bigint"
    ) == [0, 1, 10**17 + 1]


def test_log_scale_bucket_is_monotonic(spark):
    numbers = [-1e300, -2.0, -1e-9, 0.0, 0.5, 3.0, 1e300]
    buckets = apply_column_function(
        spark, lambda _: log_scale_bucket("input", 4), numbers, "double"
    )
    assert buckets == sorted(set(buckets))
