"""Tests for reading and writing files. The malformed records are synthetic."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from lakestar.plans.bronze import read_lookup_csv
from lakestar.plans.ingest import build_silver_from_deliveries
from lakestar.sources.deliveries import read_csv_trips, read_json_trips
from lakestar.sources.exports import export
from lakestar.sources.files import read_raw
from lakestar.sources.replay import read_in_batches
from lakestar.sources.scratch import materialize, create_scratch_folder
from lakestar.sources.staging import stage_as_csv, stage_lines
from tests.compare import assert_same_rows
from tests.odd_rows import make_edge_case_csv_lines
from tests.rows import make_df, message, trip, values, write_rows, zone


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_export_round_trips_with_inferred_schema(spark, tmp_path, file_format):
    df = spark.createDataFrame(
        [(2**40, 0.5, ' a, "b" '), (None, -1.0, "N/A")], "a bigint, b double, c string"
    )
    export(df, str(tmp_path / "out"), file_format)
    assert_same_rows(read_raw(spark, str(tmp_path / "out"), file_format), df)


def test_export_does_not_overwrite_existing_plain_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="already exists"):
        export(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


@pytest.mark.parametrize("file_format", ["xml", "CSV"])
def test_unsupported_format_is_rejected_before_any_write(lake, tmp_path, file_format):
    path = write_rows(tmp_path / "trips.parquet", [trip()])
    with pytest.raises(ValueError, match=file_format):
        build_silver_from_deliveries(
            lake.silver_trips, [(path, "parquet"), (path, file_format)]
        )
    assert not Path(lake.base_folder).exists()


def test_lookup_strings_round_trip_through_csv(spark):
    names = [
        'a, "b"',
        "back\\",
        "two\nlines",
        "cr\rlf\r\n",
        " padded ",
        "#1",
        "007",
        "N/A",
        "null",
        "é" * 30_000,
        None,
    ]
    lookup_df = make_df(
        spark,
        [
            zone(None, None, None, None),
            *(zone(i, name=name) for i, name in enumerate(names)),
        ],
    )
    assert_same_rows(read_lookup_csv(spark, stage_as_csv(lookup_df)), lookup_df)


def test_large_file_is_staged_in_chunks_without_data_loss(spark):
    lines_df = make_df(spark, make_edge_case_csv_lines())
    unchunked_df, chunked_df = (
        read_csv_trips(spark, stage_lines(lines_df, True, size)) for size in (1000, 7)
    )
    assert len(chunked_df.inputFiles()) > len(unchunked_df.inputFiles())
    assert_same_rows(chunked_df, unchunked_df)


def test_malformed_csv_field_becomes_null_without_affecting_other_fields(
    spark, tmp_path
):
    (tmp_path / "day.csv").write_text(
        'header\r\n1,2025-11-05 12:00:00,05/11/2025,two,"1,5",2.0\r\n\r\n'
    )
    typed_df = read_csv_trips(spark, str(tmp_path))
    columns = [
        "file_name",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "rate_code_id",
        "extra",
    ]
    assert values(typed_df, *columns) == [("day.csv", None, None, None, 2, None)]


def test_json_reader_uses_last_duplicate_key_and_keeps_corrupt_records(spark, tmp_path):
    record = json.dumps({"Airport_fee": 1, "airport_fee": "1.75", "VendorID": ""})
    (tmp_path / "day.json").write_text(f"{record}\n\n{record[:9]}\n")
    typed_df = read_json_trips(spark, str(tmp_path))
    assert values(typed_df, "corrupt_line", "vendor_id", "airport_fee") == [
        (None, "", 1.75),
        (record[:9], None, None),
    ]


def test_replay_reads_each_row_once_in_file_order(spark, tmp_path):
    path = write_rows(
        tmp_path / "feed.parquet",
        [message(msg_id, 0, trip()) for msg_id in (5, 1, 5, 2, 9, 3, 4)],
    )
    assert [
        values(batch, "message_id") for batch in read_in_batches(spark, path, 3)
    ] == [[1, 5, 5], [2, 3, 9], [4]]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "step")
