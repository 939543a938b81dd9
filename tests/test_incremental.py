"""Check that incremental loads, corrections and releases match a full rebuild regardless of order or interruptions."""

from datetime import date

import pytest

from lakestar.operators.audit import add_audit, drop_audit
from lakestar.operators.schema import SchemaError
from lakestar.plans.corrections import (
    apply_corrections_to_lake,
    get_ledger_table,
    merge_corrections,
    record_corrections,
    refresh_summary,
    build_daily_summary,
)
from lakestar.plans.dimensions import merge_release, build_zone_history
from lakestar.plans.gold import to_dimension, to_fact
from lakestar.plans.incremental import (
    load_trip_file,
    list_loaded_files,
    roll_back_trip_file,
)
from lakestar.plans.refresh import run_all
from lakestar.plans.repair import apply_releases, repair_location_keys
from lakestar.plans.silver import clean_locations
from lakestar.quality.integrity import assert_star_integrity
from lakestar.specs import LEGACY_OPTIONAL_COLUMNS
from lakestar.streaming.trips import start_fact_corrections
from tests.compare import assert_same_rows
from tests.faults import stopped_before_publishing
from tests.rows import (
    DAY,
    LOOKUP_CSV,
    correction,
    make_df,
    reversal,
    silver,
    trip,
    values,
    write_rows,
    zone,
)
from tests.writes import count_written_rows

QUIET_TRIP = trip(-3 * DAY)
QUIET_DATE = "2025-11-02"


def make_dimension(spark, *location_ids):
    return to_dimension(clean_locations(make_df(spark, list(map(zone, location_ids)))))


def untouched_partition_files(table):
    files = [
        path
        for path in table.read([QUIET_DATE]).inputFiles()
        if "/patches/" not in path
    ]
    assert files
    return files


def test_file_loads_are_idempotent_and_match_full_rebuild(spark, dated_lake):
    fact = dated_lake.fact_trip
    dated_lake.dim_location.overwrite(make_dimension(spark, 1, 2))
    first_batch = [
        QUIET_TRIP,
        trip(0),
        trip(-DAY),
        reversal(trip(2)),
        trip(3, extra=None),
    ]
    second_batch = [
        trip(0, fare_amount=9.0),
        reversal(trip(-DAY)),
        trip(2),
        trip(3, extra=-1.0),
        trip(DAY),
    ]
    load_trip_file(dated_lake, "first", make_df(spark, first_batch))
    files_before = untouched_partition_files(fact)
    with stopped_before_publishing(fact):
        load_trip_file(dated_lake, "second", make_df(spark, second_batch))
    for name, rows in (
        ("first", first_batch),
        ("second", second_batch),
        ("second", second_batch),
    ):
        load_trip_file(dated_lake, name, make_df(spark, rows))
    assert_same_rows(
        fact.read(),
        to_fact(
            silver(spark, first_batch + second_batch), dated_lake.dim_location.read()
        ),
    )
    assert list_loaded_files(dated_lake) == ["first", "second"]
    assert (fact.manifest().version, untouched_partition_files(fact)) == (
        2,
        files_before,
    )


def test_load_fails_when_fact_has_no_bronze_history(spark, dated_lake):
    dated_lake.fact_trip.overwrite(
        to_fact(silver(spark, [trip()]), make_dimension(spark, 1))
    )
    with pytest.raises(ValueError, match="lacks the bronze rows"):
        load_trip_file(dated_lake, "late", make_df(spark, [trip(1)]))


def test_backfill_deduplicates_against_existing_rows_and_is_idempotent(spark, lake):
    current_rows = [QUIET_TRIP, trip(0, cbd_congestion_fee=0.75), reversal(trip(1))]
    legacy_rows = [trip(start, cbd_congestion_fee=None) for start in (0, 1, -365 * DAY)]
    legacy_df = make_df(spark, legacy_rows).drop(*LEGACY_OPTIONAL_COLUMNS)
    load_trip_file(lake, "current", make_df(spark, current_rows))
    with pytest.raises(SchemaError, match="airport_fee"):
        load_trip_file(
            lake, "old", legacy_df.drop("airport_fee"), LEGACY_OPTIONAL_COLUMNS
        )
    for name in ("old", "old under another name"):
        load_trip_file(lake, name, legacy_df, LEGACY_OPTIONAL_COLUMNS)
    assert_same_rows(
        drop_audit(lake.silver_trips.read()), silver(spark, current_rows + legacy_rows)
    )


def test_batch_spanning_all_partitions_writes_only_changed_rows(spark, dated_lake):
    days = [day * DAY for day in range(10)]
    dated_lake.dim_location.overwrite(make_dimension(spark, 1, 2))
    load_trip_file(
        dated_lake,
        "first",
        make_df(spark, [trip(day + start) for day in days for start in range(50)]),
    )
    late_rows = [
        row
        for day in days
        for row in (trip(day + 99), trip(day, fare_amount=1.0), trip(day + 1))
    ]
    load_trip_file(dated_lake, "late", make_df(spark, late_rows))
    apply_corrections_to_lake(
        dated_lake,
        make_df(spark, [correction(day, 1, reversal(trip(day + 2))) for day in days]),
        "inbox",
    )
    for table in (dated_lake.silver_trips, dated_lake.fact_trip):
        assert (count_written_rows(table), table.read().count()) == (500 + 20 + 10, 500)


def test_file_rollback_restores_replaced_and_suppressed_rows(spark, dated_lake):
    fact = dated_lake.fact_trip
    dated_lake.dim_location.overwrite(make_dimension(spark, 1, 2))
    valid_rows = [QUIET_TRIP, trip(0), trip(1), trip(2)]
    load_trip_file(dated_lake, "good", make_df(spark, valid_rows))
    load_trip_file(
        dated_lake,
        "faulty",
        make_df(spark, [trip(0, fare_amount=1.0), reversal(trip(1)), trip(DAY)]),
    )
    apply_corrections_to_lake(
        dated_lake,
        make_df(spark, [correction(1, 1, trip(2, total_amount=20.0))]),
        "inbox",
    )
    files_before = untouched_partition_files(fact)
    with stopped_before_publishing(fact):
        roll_back_trip_file(dated_lake, "faulty")
    assert values(fact.read(), "fare_amount") == [1.0, 10.0, 10.0, 10.0]
    roll_back_trip_file(dated_lake, "faulty")
    version = fact.manifest().version
    roll_back_trip_file(dated_lake, "faulty")
    expected = silver(spark, [*valid_rows[:3], trip(2, total_amount=20.0)])
    assert_same_rows(fact.read(), to_fact(expected, dated_lake.dim_location.read()))
    assert (
        list_loaded_files(dated_lake),
        fact.manifest().version,
        untouched_partition_files(fact),
    ) == (["good"], version, files_before)


def test_incremental_jobs_keep_lake_consistent_after_full_refresh(
    spark, dated_lake, tmp_path
):
    lake, last_year = dated_lake, -365 * DAY
    (tmp_path / "lookup.csv").write_text(LOOKUP_CSV)
    first_batch = [trip(0), trip(1), trip(2, pulocationid=7), trip(3)]
    run_all(
        lake,
        write_rows(tmp_path / "first.parquet", first_batch),
        str(tmp_path / "lookup.csv"),
    )
    load_trip_file(lake, "second", make_df(spark, [trip(DAY), reversal(trip(0))]))
    for name, start in (("morning", last_year - 3600), ("afternoon", last_year + 3600)):
        backfill_df = make_df(spark, [trip(start, meter_note="old")]).drop(
            *LEGACY_OPTIONAL_COLUMNS
        )
        load_trip_file(lake, name, backfill_df, LEGACY_OPTIONAL_COLUMNS)
    apply_corrections_to_lake(
        lake, make_df(spark, [correction(1, 1, trip(1, total_amount=20.0))]), "by hand"
    )
    write_rows(
        tmp_path / "inbox" / "1.parquet",
        [correction(2, 2, reversal(trip(3))), correction(3, 2, trip(0))],
    )
    start_fact_corrections(lake, str(tmp_path / "inbox")).awaitTermination()
    load_trip_file(
        lake,
        "third",
        make_df(spark, [reversal(trip(1)), trip(3, fare_amount=1.0), trip(2 * DAY)]),
    )
    apply_releases(lake, [(make_df(spark, [zone(7)]), date(2025, 12, 1))])
    assert_star_integrity(lake)

    start_offsets = (0, DAY, 2 * DAY, last_year - 3600, last_year + 3600)
    expected = silver(
        spark,
        [
            trip(1, total_amount=20.0),
            trip(2, pulocationid=7),
            *map(trip, start_offsets),
        ],
    )
    lake.silver_trips.fold()
    assert_same_rows(drop_audit(lake.silver_trips.read()), expected)
    assert_same_rows(
        lake.fact_trip.read(), to_fact(expected, make_dimension(spark, 1, 2, 7))
    )


STORED_TRIPS = [
    QUIET_TRIP,
    trip(0, total_amount=90.0),
    trip(1),
    trip(DAY, vendorid=2),
    reversal(trip(3)),
]
OLDER_CORRECTIONS = [
    correction(9, 1, trip(0, total_amount=50.0)),
    correction(8, 1, trip(DAY, vendorid=2)),
    correction(7, 1, trip(3)),
]
NEWER_CORRECTIONS = [
    correction(2, 2, trip(0, total_amount=20.0, passenger_count=None)),
    correction(1, 2, trip(0, total_amount=30.0)),
    correction(3, 2, reversal(trip(DAY, vendorid=2))),
    correction(4, 2, trip(2 * DAY)),
    correction(5, 2, trip(5, vendorid=None)),
]
CORRECTED_TRIPS = [
    QUIET_TRIP,
    trip(0, total_amount=20.0, passenger_count=None),
    trip(1),
    trip(3),
    trip(2 * DAY),
]


@pytest.mark.parametrize(
    "batches",
    [
        (OLDER_CORRECTIONS, NEWER_CORRECTIONS, OLDER_CORRECTIONS),
        (NEWER_CORRECTIONS, OLDER_CORRECTIONS),
    ],
    ids=["replayed", "reversed"],
)
def test_trips_and_summary_reflect_latest_correction(spark, dated_lake, batches):
    trips = dated_lake.silver_trips
    summary = dated_lake.table("summary")
    ledger = get_ledger_table(dated_lake)
    trips.overwrite(add_audit(silver(spark, STORED_TRIPS), "files"))
    summary.overwrite(build_daily_summary(trips.read()))
    files_before = untouched_partition_files(trips)
    for batch in batches:
        record_corrections(ledger, make_df(spark, batch), "inbox")
        refresh_summary(summary, trips, ledger)
        merge_corrections(dated_lake)
    assert_same_rows(drop_audit(trips.read()), silver(spark, CORRECTED_TRIPS))
    assert_same_rows(
        summary.read(), build_daily_summary(silver(spark, CORRECTED_TRIPS))
    )
    assert untouched_partition_files(trips) == files_before


def test_failed_merge_leaves_trips_unchanged_and_next_merge_recovers(spark, dated_lake):
    trips = dated_lake.silver_trips
    ledger = get_ledger_table(dated_lake)
    trips.overwrite(add_audit(silver(spark, STORED_TRIPS), "files"))
    record_corrections(ledger, make_df(spark, OLDER_CORRECTIONS), "inbox")
    with stopped_before_publishing(trips):
        merge_corrections(dated_lake)
    assert_same_rows(drop_audit(trips.read()), silver(spark, STORED_TRIPS))
    record_corrections(ledger, make_df(spark, NEWER_CORRECTIONS), "inbox")
    merge_corrections(dated_lake)
    assert_same_rows(drop_audit(trips.read()), silver(spark, CORRECTED_TRIPS))


MAY, JUNE, JULY = (date(2025, month, 1) for month in (5, 6, 7))
ZONE_SNAPSHOTS = {
    MAY: [zone(1), zone(2), zone(3)],
    JUNE: [zone(1, name="Dock"), zone(2, name=None), zone(3)],
    JULY: [zone(1), zone(2, name="Mill")],
}


def test_merge_release_handles_out_of_order_and_replayed_releases(spark, lake):
    for release_date in (JULY, MAY, JUNE, JUNE):
        merge_release(
            lake.dim_location,
            make_df(spark, ZONE_SNAPSHOTS[release_date]),
            release_date,
        )
    members = values(
        lake.dim_location.read(),
        "location_id",
        "zone",
        "first_release",
        "last_release",
        "is_active",
    )
    assert members == [
        (1, "Harbour", MAY, JULY, True),
        (2, "Mill", MAY, JULY, True),
        (3, "Harbour", MAY, JUNE, False),
    ]


def test_reverted_and_reinstated_zones_get_new_scd2_versions(spark):
    releases = make_df(
        spark,
        [
            {**row, "release_date": day}
            for day, rows in ZONE_SNAPSHOTS.items()
            for row in rows
        ],
    )
    expected = [
        (1, MAY, JUNE),
        (1, JUNE, JULY),
        (1, JULY, None),
        (2, MAY, JUNE),
        (2, JULY, None),
        (3, MAY, JULY),
    ]
    assert (
        values(build_zone_history(releases), "location_id", "valid_from", "valid_to")
        == expected
    )


def test_repair_writes_only_rows_with_newly_resolved_keys(spark, dated_lake):
    fact = dated_lake.fact_trip
    trips = silver(
        spark,
        [
            {**QUIET_TRIP, "dolocationid": 8},
            trip(pulocationid=7),
            trip(dolocationid=7),
            trip(),
        ],
    )
    fact.overwrite(to_fact(trips, make_dimension(spark, 1, 2)))
    files_before = untouched_partition_files(fact)
    for _ in range(2):
        repair_location_keys(fact, make_dimension(spark, 7))
    assert_same_rows(fact.read(), to_fact(trips, make_dimension(spark, 1, 2, 7)))
    assert (
        untouched_partition_files(fact),
        fact.manifest().version,
        count_written_rows(fact),
    ) == (files_before, 2, 4 + 2)
