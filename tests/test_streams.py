"""Tests that streams converge to the batch result regardless of arrival order or where they are interrupted."""

from random import Random

from lakestar.catalog import LIVE_TABLES
from lakestar.plans.gold import to_dimension, to_fact
from lakestar.plans.silver import clean_locations
from lakestar.streaming.feed import append_new_messages, get_messages_table, start_feed
from lakestar.streaming.monitors import (
    LIVE_BUSY_PERIODS,
    LIVE_DEMAND_WINDOWS,
    LIVE_VENDOR_HEALTH,
)
from lakestar.streaming.outages import (
    find_feed_outages,
    get_heartbeats_table,
    start_heartbeats,
)
from lakestar.streaming.trips import (
    LIVE_REFUNDS,
    LIVE_SILVER_TRIPS,
    start_fact_corrections,
)
from tests.compare import assert_same_rows
from tests.faults import stopped_before_publishing
from tests.rows import (
    DAY,
    after_noon,
    correction,
    make_df,
    message,
    reversal,
    silver,
    trip,
    values,
    write_rows,
    zone,
)
from tests.writes import frames_written, count_written_rows

MIDNIGHT = DAY // 2


def test_live_tables_process_messages_exactly_once_across_restarts(lake, tmp_path):
    input_dir = tmp_path / "inbox"
    before_midnight = trip(MIDNIGHT - 590)
    after_midnight = trip(MIDNIGHT + 610)
    midnight_trip = trip(MIDNIGHT + 10, vendorid=2)
    cancelled = trip(0, pulocationid=5)
    batch_1 = [
        message(1, DAY, before_midnight),
        message(2, DAY, after_midnight),
        message(3, 900, reversal(cancelled)),
    ]
    batch_2 = [
        batch_1[0],
        message(4, DAY, midnight_trip),
        message(5, 700, cancelled),
        message(5, 700, cancelled),
    ]
    batch_3 = [batch_1[1], message(6, DAY + 30, reversal(after_midnight))]

    def process_available_files():
        start_feed(lake, str(input_dir), list(LIVE_TABLES.values())).awaitTermination()

    write_rows(input_dir / "1.parquet", batch_1)
    process_available_files()
    assert LIVE_BUSY_PERIODS.of(lake).read().count() == 2
    assert values(LIVE_REFUNDS.of(lake).read(), "charge_id") == [None]
    write_rows(input_dir / "2.parquet", batch_2)
    for table in (get_messages_table(lake), LIVE_BUSY_PERIODS.of(lake)):
        with stopped_before_publishing(table):
            process_available_files()
    write_rows(input_dir / "3.parquet", batch_3)
    process_available_files()

    assert values(get_messages_table(lake).read(), "message_id") == [1, 2, 3, 4, 5, 6]
    assert values(LIVE_SILVER_TRIPS.of(lake).read(), "tpep_pickup_datetime") == [
        after_noon(MIDNIGHT - 590),
        after_noon(MIDNIGHT + 10),
    ]
    assert values(
        LIVE_REFUNDS.of(lake).read(), "refund_id", "charge_id", "delay_seconds"
    ) == [(3, 5, 200), (6, 2, 30)]
    assert values(LIVE_BUSY_PERIODS.of(lake).read(), "pickups", "vendors") == [
        (1, ["1"]),
        (3, ["1", "2"]),
    ]
    assert sum(values(LIVE_DEMAND_WINDOWS.of(lake).read(), "pickups")) == 4 * 4
    health = values(
        LIVE_VENDOR_HEALTH.of(lake).read(),
        "vendor_id",
        "messages",
        "invalid_messages",
        "late_messages",
    )
    assert health == [("1", 2, 1, 0), ("1", 3, 1, 2), ("2", 1, 0, 1)]


def test_streaming_corrections_distinguish_trips_with_same_hashed_keys(
    spark, dated_lake, tmp_path
):
    input_dir = tmp_path / "inbox"
    fact_table = dated_lake.fact_trip
    dated_lake.dim_location.overwrite(
        to_dimension(clean_locations(make_df(spark, [zone(1)])))
    )
    target_trip = trip(dolocationid=98)
    colliding_trip = trip(dolocationid=99)

    def build_fact(rows):
        return to_fact(silver(spark, rows), dated_lake.dim_location.read())

    fact_table.overwrite(build_fact([target_trip, colliding_trip]))
    write_rows(
        input_dir / "1.parquet",
        [correction(1, 2, reversal(target_trip)), correction(2, 2, trip(DAY))],
    )
    with stopped_before_publishing(fact_table):
        start_fact_corrections(dated_lake, str(input_dir)).awaitTermination()
    write_rows(input_dir / "2.parquet", [correction(3, 1, target_trip)])
    start_fact_corrections(dated_lake, str(input_dir)).awaitTermination()
    assert_same_rows(fact_table.read(), build_fact([colliding_trip, trip(DAY)]))


def test_late_message_fills_gap_and_removes_outage(lake, tmp_path):
    input_dir = tmp_path / "inbox"
    initial_messages = [
        message(i, received, trip())
        for i, received in enumerate((0, 10, 3000, 4800, 6601))
    ]
    write_rows(
        input_dir / "1.parquet",
        Random(0).sample(initial_messages, len(initial_messages)),
    )
    with stopped_before_publishing(get_heartbeats_table(lake)):
        start_heartbeats(lake, str(input_dir)).awaitTermination()
    start_heartbeats(lake, str(input_dir)).awaitTermination()
    assert values(find_feed_outages(lake), "gap_start") == [
        after_noon(10),
        after_noon(4800),
    ]
    write_rows(input_dir / "2.parquet", [initial_messages[0], message(9, 1500, trip())])
    start_heartbeats(lake, str(input_dir)).awaitTermination()
    assert values(find_feed_outages(lake), "gap_start", "gap_end") == [
        (after_noon(4800), after_noon(6601))
    ]


def test_inactive_vendor_has_open_outage(lake, tmp_path):
    periodic_messages = [message(i, 1500 * i, trip()) for i in range(4)]
    write_rows(
        tmp_path / "inbox" / "1.parquet",
        [*periodic_messages, message(9, 900, trip(vendorid=2))],
    )
    start_heartbeats(lake, str(tmp_path / "inbox")).awaitTermination()
    outages = values(
        find_feed_outages(lake),
        "vendor_id",
        "gap_start",
        "gap_end",
        "gap_minutes",
        "is_open",
    )
    assert outages == [("2", after_noon(900), after_noon(4500), 60.0, True)]


def test_micro_batch_skips_unrelated_partitions_and_unchanged_rows(spark, lake):
    messages_table = get_messages_table(lake)
    live_tables = (LIVE_SILVER_TRIPS, LIVE_REFUNDS, LIVE_BUSY_PERIODS)

    def process_batch(rows):
        append_new_messages(messages_table, make_df(spark, rows), "inbox")
        for table in live_tables:
            table.update(messages_table, table.of(lake))

    process_batch(
        [
            message(1, 0, trip(-9 * DAY)),
            message(2, 700, trip(1)),
            message(3, 800, reversal(trip(2))),
        ]
    )
    with frames_written() as written_dfs:
        process_batch([message(4, 900, trip(3)), message(5, 950, reversal(trip(1)))])
    assert not [
        path for df in written_dfs for path in df.inputFiles() if "2025-10-27" in path
    ]
    assert [count_written_rows(table.of(lake)) for table in live_tables[:2]] == [
        2 + 2,
        1 + 1,
    ]
    assert values(LIVE_REFUNDS.of(lake).read(), "refund_id", "charge_id") == [
        (3, None),
        (5, 2),
    ]
