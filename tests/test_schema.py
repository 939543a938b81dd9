from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from lakestar.operators.audit import AUDIT_COLUMNS, add_audit, drop_audit
from lakestar.operators.rules import (
    fill_defaults,
    first_violated_rule,
    drop_null_rows,
    filter_valid_rows,
)
from lakestar.operators.schema import SchemaError, align_to_schema, enforce_schema
from lakestar.specs import TRIPS
from tests.rows import NAN, make_df, collect_records, trip, values


def test_columns_are_renamed_and_cast_case_insensitively(spark):
    raw_df = make_df(spark, [trip(meter_note="retired")])
    typed_df = enforce_schema(
        raw_df.toDF(*map(str.upper, raw_df.columns)), TRIPS.fields
    )
    assert typed_df.dtypes == [(field.name, field.type) for field in TRIPS.fields]
    assert values(typed_df, "vendor_id", "pu_location_id") == [("1", 1)]


def test_failed_cast_returns_null_and_keeps_row(spark):
    raw_df = make_df(spark, [trip(passenger_count=2**31)]).withColumn(
        "ratecodeid", lit("x")
    )
    typed_df = enforce_schema(raw_df, TRIPS.fields)
    assert values(typed_df, "passenger_count", "rate_code_id", "fare_amount") == [
        (None, None, 10.0)
    ]


def test_missing_column_raises_unless_optional(spark):
    raw_df = make_df(spark, [trip()]).drop("cbd_congestion_fee")
    with pytest.raises(SchemaError) as exc_info:
        enforce_schema(raw_df.drop("vendorid"), TRIPS.fields)
    assert exc_info.value.columns == ["cbd_congestion_fee", "vendorid"]
    assert values(
        enforce_schema(raw_df, TRIPS.fields, optional=["cbd_congestion_fee"]),
        "cbd_congestion_fee",
    ) == [None]


def test_align_to_schema_matches_by_name_and_handles_special_characters(spark):
    target_schema = spark.createDataFrame([], "`a.b` int, `Old ``x` string").schema
    df = spark.createDataFrame([(0.5, 7)], "`new one` double, `A.B` int")
    assert collect_records(align_to_schema(df, target_schema, evolve=True)) == [
        {"a.b": 7, "Old `x": None, "new one": 0.5}
    ]


def test_align_to_schema_rejects_type_change(spark):
    with pytest.raises(SchemaError, match="other types"):
        align_to_schema(spark.range(1), spark.createDataFrame([], "id string").schema)


def test_audit_columns_are_reproducible_and_can_be_dropped(spark):
    audited_df = add_audit(
        spark.range(3),
        "/in",
        loaded_at=datetime(2025, 12, 1, 23, 30, tzinfo=timezone.utc),
    )
    assert set(values(audited_df, *AUDIT_COLUMNS)) == {
        (date(2025, 12, 1), "/in", datetime(2025, 12, 1, 23, 30))
    }
    assert drop_audit(drop_audit(audited_df)).columns == ["id"]


@pytest.fixture
def amounts(spark):
    return spark.createDataFrame(
        [(1, 5.0), (2, -1.0), (3, NAN), (4, None)], "id int, amount double"
    )


def test_null_fails_validation_and_nan_passes(amounts):
    assert values(filter_valid_rows(amounts, ["amount >= 0", col("id") > 0]), "id") == [
        1,
        3,
    ]
    assert values(drop_null_rows(amounts, ["id", "amount"]), "id") == [1, 2, 3]


def test_first_violated_rule_returns_rule_name(amounts):
    reason = first_violated_rule({"sign": "amount >= 0", "size": "id < 2"})
    assert values(amounts.withColumn("why", reason), "id", "why") == [
        (1, None),
        (2, "sign"),
        (3, "size"),
        (4, "sign"),
    ]


def test_fill_defaults_replaces_null_and_nan(amounts):
    assert values(fill_defaults(amounts, {"amount": 0.0}), "amount") == [
        -1.0,
        0.0,
        0.0,
        5.0,
    ]
