import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakestar.operators.audit import AUDIT_COLUMNS, drop_audit
from lakestar.operators.schema import SchemaError
from lakestar.plans import views
from lakestar.plans.ingest import build_silver_from_deliveries, stage_deliveries
from lakestar.plans.lake import Lake
from lakestar.plans.refresh import (
    TABLE_NAMES,
    run_all,
    run_from_bronze,
    run_gold,
    run_trips,
    compute_control_totals,
)
from lakestar.quality.integrity import (
    IntegrityError,
    check_star_schema,
    assert_star_integrity,
)
from lakestar.sources.exports import export
from tests.compare import assert_same_rows
from tests.faults import stopped_before_publishing
from tests.rows import DAY, LOOKUP_CSV, make_df, silver, trip, values, write_rows

ROWS = [trip(), trip(), trip(DAY + 0.25, pulocationid=99), trip(5, trip_distance=0.0)]


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "lookup.csv").write_text(LOOKUP_CSV)
    return write_rows(tmp_path / "trips.parquet", ROWS), str(tmp_path / "lookup.csv")


def get_table_versions(lake):
    return [getattr(lake, name).manifest().version for name in TABLE_NAMES]


def test_full_refresh_overwrites_previous_run(lake, inputs, tmp_path):
    run_all(
        lake,
        write_rows(tmp_path / "earlier.parquet", [trip(-DAY, meter_note="retired")]),
        inputs[1],
    )
    run_all(lake, *inputs)
    row_counts = dict(values(compute_control_totals(lake), "table_name", "row_count"))
    assert row_counts == {**dict.fromkeys(TABLE_NAMES, 2), "bronze_trips": 4}
    assert (
        values(lake.bronze_trips.read(), "_data_source", "meter_note")
        == [(inputs[0], None)] * 4
    )
    (audit_values,) = set(values(lake.bronze_trips.read(), *AUDIT_COLUMNS))
    assert values(lake.silver_trips.read(), *AUDIT_COLUMNS) == [audit_values] * 2


def test_restart_skips_completed_steps(lake, inputs):
    with stopped_before_publishing(lake.silver_trips):
        run_all(lake, *inputs, run_id="november")
    assert get_table_versions(lake) == [1, 1, 0, 1, 0, 0]
    run_all(lake, *inputs, run_id="november")
    assert get_table_versions(lake) == [1] * 6
    assert lake.fact_trip.read().count() == 2
    run_all(lake, *inputs, run_id="december")
    assert get_table_versions(lake) == [2] * 6


def test_run_id_cannot_be_reused_for_different_input(lake, inputs, tmp_path):
    run_trips(lake, inputs[0], run_id="november")
    with pytest.raises(ValueError, match="another id"):
        run_trips(
            lake, write_rows(tmp_path / "other.parquet", [trip(9)]), run_id="november"
        )


def test_failed_read_blocks_only_downstream_tables(lake, inputs, tmp_path):
    with pytest.raises(AnalysisException):
        run_all(lake, inputs[0], str(tmp_path / "missing.csv"))
    assert get_table_versions(lake) == [1, 0, 1, 0, 0, 0]
    with pytest.raises(FileNotFoundError):
        run_gold(lake)
    assert not lake.fact_trip.exists()


def test_missing_column_fails_silver_load(lake, tmp_path):
    row = {name: value for name, value in trip().items() if name != "airport_fee"}
    with pytest.raises(SchemaError, match="airport_fee"):
        run_trips(lake, write_rows(tmp_path / "narrow.parquet", [row]))
    assert not lake.silver_trips.exists()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_exported_text_files_produce_same_silver_rows(
    spark, lake, tmp_path, file_format
):
    export(make_df(spark, ROWS), str(tmp_path / "text"), file_format)
    run_trips(lake, str(tmp_path / "text"), file_format=file_format)
    assert_same_rows(views.trips(spark, lake.base_folder), silver(spark, ROWS))


def test_refresh_and_ingestion_cast_dirty_text_deliveries_consistently(spark, odd_city):
    for path, file_format in stage_deliveries(spark, odd_city)[1:]:
        refreshed = Lake(spark)
        ingested = Lake(spark).silver_trips
        run_trips(refreshed, path, file_format=file_format)
        build_silver_from_deliveries(ingested, [(path, file_format)])
        assert_same_rows(
            drop_audit(refreshed.silver_trips.read()),
            drop_audit(ingested.read()).drop("source_format"),
        )


@pytest.mark.parametrize("layer_format", ["orc", "parquet"])
def test_plain_tables_are_readable_with_standard_spark_reader(
    spark, inputs, tmp_path, layer_format
):
    lake = Lake(spark, str(tmp_path / "plain"), layer_format=layer_format)
    run_all(lake, *inputs)
    bronze_files = lake.bronze_trips.read().inputFiles()
    run_from_bronze(lake)
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        run_all(Lake(spark, lake.base_folder, layer_format="unheard_of"), *inputs)
    assert_same_rows(
        drop_audit(spark.read.load(lake.silver_trips.path, layer_format)),
        silver(spark, ROWS),
    )
    fact_df = spark.read.load(lake.fact_trip.path, layer_format)
    assert (
        fact_df.count(),
        len(fact_df.columns),
        len(lake.fact_trip.retired_folders()),
    ) == (2, 23, 1)
    assert lake.bronze_trips.read().inputFiles() == bronze_files


def test_integrity_checks_detect_incorrect_surrogate_keys(lake, inputs):
    run_all(lake, *inputs)
    swapped_keys = {
        "pu_location_sk": col("do_location_sk"),
        "do_location_sk": col("pu_location_sk"),
    }
    for invalid_keys in (
        swapped_keys,
        {"do_location_sk": lit(None).cast("string")},
        {"trip_sk": lit("x")},
    ):
        fact_df = lake.fact_trip.read().withColumns(invalid_keys)
        findings_df = check_star_schema(
            fact_df, lake.dim_location.read(), lake.silver_trips.read()
        )
        assert values(
            findings_df.filter("severity = 'error' AND violations = 2"), "check_name"
        ) == ["dates_unlike_silver"]


def test_integrity_checks_detect_all_violation_types(lake, inputs):
    run_all(lake, *inputs)
    assert_star_integrity(lake)
    fact_df = lake.fact_trip.read()
    dimension_df = lake.dim_location.read()
    invalid_exprs = {
        "do_location_sk": "'gone'",
        "fare_amount": "-1d",
        "extra": "double('NaN')",
        "trip_duration": "0d",
    }
    invalid_df = fact_df.withColumns(
        {name: F.expr(expr) for name, expr in invalid_exprs.items()}
    )
    duplicated_df = dimension_df.union(dimension_df.withColumn("zone", lit(None)))
    findings = dict(
        values(
            check_star_schema(invalid_df, duplicated_df, lake.silver_trips.read()),
            "check_name",
            "violations",
        )
    )
    assert (
        findings == {**dict.fromkeys(findings, 2), "trips_without_zone": 1}
        and len(findings) == 9
    )
    lake.fact_trip.overwrite(fact_df.filter("pu_location_sk IS NULL"))
    with pytest.raises(IntegrityError, match="^dates_unlike_silver: 1$"):
        assert_star_integrity(lake)
