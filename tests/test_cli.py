import pytest

from lakestar.catalog import JOBS
from lakestar.cli import main
from tests.rows import (
    DAY,
    LOOKUP_CSV,
    after_noon,
    correction,
    message,
    reversal,
    trip,
    values,
    write_rows,
)


@pytest.fixture
def lookup(tmp_path):
    (tmp_path / "lookup.csv").write_text(LOOKUP_CSV)
    return str(tmp_path / "lookup.csv")


def test_lake_lifecycle_end_to_end(spark, lake, lookup, tmp_path, capsys):
    lake_args = ["--lake", lake.base_folder]
    trips_path = write_rows(
        tmp_path / "trips.parquet", [trip(0), trip(DAY), trip(2 * DAY)]
    )
    corrections = [
        correction(1, 1, trip(0, total_amount=20.0)),
        correction(2, 1, reversal(trip(DAY))),
    ]
    main(
        [
            "refresh",
            *lake_args,
            "--trips",
            trips_path,
            "--locations",
            lookup,
            "--by-date",
        ]
    )
    main(
        [
            "correct",
            *lake_args,
            "--corrections",
            write_rows(tmp_path / "corrections.parquet", corrections),
        ]
    )
    main(["check", *lake_args])
    main(
        [
            "run",
            "borough_flow_matrix",
            "--data",
            lake.base_folder,
            "--output",
            str(tmp_path / "flows"),
        ]
    )
    main(
        [
            "export",
            "gold/fact_trip",
            *lake_args,
            "--output",
            str(tmp_path / "fact"),
            "--format",
            "orc",
        ]
    )
    main(["fold", *lake_args])
    main(["retired", "gold/fact_trip", *lake_args])
    assert values(
        spark.read.parquet(str(tmp_path / "flows")), "do_borough", "revenue"
    ) == [("South", 33.5)]
    assert values(spark.read.orc(str(tmp_path / "fact")), "total_amount") == [
        13.5,
        20.0,
    ]
    *partition_paths, patch_path = capsys.readouterr().out.splitlines()
    assert [path[-10:] for path in partition_paths] == [
        "2025-11-05",
        "2025-11-06",
    ] and "/patches/" in patch_path


def test_incremental_load_and_withdraw_after_single_stage_refreshes(
    lake, lookup, tmp_path
):
    lake_args = ["--lake", lake.base_folder]
    for stage in ("bronze_locations", "silver_locations", "dim_location"):
        main(["refresh", *lake_args, "--only", stage, "--locations", lookup])
    for start in (0, 1, 0):
        main(
            [
                "load",
                *lake_args,
                "--trips",
                write_rows(tmp_path / f"{start}.parquet", [trip(start)]),
            ]
        )
    assert lake.fact_trip.read().count() == 2
    main(["withdraw", *lake_args, "--trips", str(tmp_path / "0.parquet")])
    assert values(lake.fact_trip.read(), "tpep_pickup_datetime") == [after_noon(1)]


def test_loads_csv_trips_and_zone_release_into_lake_built_from_parquet(
    lake, lookup, tmp_path
):
    lake_args = ["--lake", lake.base_folder]
    main(
        [
            "refresh",
            *lake_args,
            "--trips",
            write_rows(tmp_path / "trips.parquet", [trip(0)]),
            "--locations",
            lookup,
        ]
    )
    rows = [
        trip(1, passenger_count="2.0", pulocationid=7),
        trip(2, passenger_count="two"),
    ]
    (tmp_path / "late.csv").write_text(
        "\n".join(",".join(map(str, row)) for row in (rows[0], *map(dict.values, rows)))
    )
    (tmp_path / "release.csv").write_text(f"{LOOKUP_CSV}7,North,Dock,Core Area\n")
    main(["load", *lake_args, "--trips", str(tmp_path / "late.csv"), "--format", "csv"])
    main(
        [
            "release",
            *lake_args,
            "--locations",
            str(tmp_path / "release.csv"),
            "--date",
            "2025-12-01",
        ]
    )
    assert values(
        lake.fact_trip.read().filter("pu_location_sk IS NOT NULL"), "passenger_count"
    ) == [None, 1, 2]


def test_follow_processes_available_messages_and_exits(lake, tmp_path):
    write_rows(tmp_path / "inbox" / "1.parquet", [message(1, 700, trip())] * 2)
    main(
        [
            "follow",
            "--lake",
            lake.base_folder,
            "--inbox",
            str(tmp_path / "inbox"),
            "--tables",
            "gold/vendor_health",
        ]
    )
    assert values(lake.table("gold/vendor_health").read(), "messages") == [1]


def test_refresh_reports_missing_required_inputs(lake):
    with pytest.raises(SystemExit, match="--trips"):
        main(["refresh", "--lake", lake.base_folder, "--only", "trips"])


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert listed_jobs.keys() == JOBS.keys()
