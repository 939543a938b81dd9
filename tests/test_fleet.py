from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from lakestar.analytics import fleet
from lakestar.analytics.fleet import MAX_WAIT_SECONDS, assign_shifts, summarize_shifts
from lakestar.functions.times import time_bucket
from lakestar.operators.pairing import pair_last_in_first_out, estimate_block_seconds
from lakestar.plans import views
from lakestar.sources.scratch import materialize
from lakestar.specs import DROPOFF, PICKUP, TRIP_KEY
from tests.compare import as_pandas, assert_same_rows, expected_sql_frame
from tests.rows import DAY, after_noon, silver, trip, values
from tests.writes import count_shuffled_rows


def ride(start_minute, origin, destination, minutes=5, **overrides):
    return trip(
        60 * start_minute,
        60 * minutes,
        pulocationid=origin,
        dolocationid=destination,
        **overrides,
    )


def make_shuttle_trips(num_trips, first_minute=0, **overrides):
    """Build trips for one cab alternating between zones 1 and 2, with a pickup every six minutes."""
    return [
        ride(first_minute + 6 * i, 1 + i % 2, 2 - i % 2, **overrides)
        for i in range(num_trips)
    ]


def test_shifts_allow_idling_and_repositioning_but_respect_typical_travel_time(spark):
    same_cab = [ride(0, 1, 2), ride(7, 2, 1), ride(12, 1, 3), ride(30, 2, 1)]
    too_soon = ride(19, 1, 4, minutes=170)
    other_vendor = ride(36, 1, 2, vendorid=2)
    too_late = ride(140, 1, 2)
    left_running = trip(-DAY, DAY)
    shifts = summarize_shifts(
        assign_shifts(
            silver(spark, [*same_cab, too_soon, other_vendor, too_late, left_running])
        )
    )
    assert values(
        shifts,
        "shift_start",
        "trip_count",
        "occupied_minutes",
        "empty_minutes",
        "idle_minutes",
    ) == [
        (after_noon(-DAY), 1, 24 * 60, 0, 0),
        (after_noon(0), 4, 20, 10, 5),
        (after_noon(19 * 60), 1, 170, 0, 0),
        (after_noon(36 * 60), 1, 5, 0, 0),
        (after_noon(140 * 60), 1, 5, 0, 0),
    ]
    assert set(values(shifts, "vendor_id", "fleet_size")) == {
        ("1", 1),
        ("1", 3),
        ("2", 1),
    }
    assert values(shifts.where("left_running"), "shift_start") == [after_noon(-DAY)]


def test_implausible_miles_are_included_in_total_and_reported(spark):
    shifts = summarize_shifts(
        assign_shifts(
            silver(spark, [ride(0, 1, 2), ride(7, 2, 1, trip_distance=500.0)])
        )
    )
    assert values(shifts, "trip_count", "paid_miles", "implausible_miles") == [
        (2, 502, 500)
    ]


def test_shift_assignment_shuffles_trips_once(spark, monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    trips = materialize(
        silver(
            spark,
            [
                *make_shuttle_trips(40),
                *make_shuttle_trips(30, vendorid=2),
                *make_shuttle_trips(20, first_minute=600),
            ],
        )
    )
    shuffled_rows = Counter()
    tables_before = spark.catalog.listTables()
    conf_before = spark.conf.getAll

    def track_shuffled_rows(write):
        def count_and_write(self, *args, **kwargs):
            shuffled_rows.update(
                {
                    name: count_shuffled_rows(self._df, name)
                    for name in (PICKUP, "ride", "node")
                }
            )
            write(self, *args, **kwargs)

        return count_and_write

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            track_shuffled_rows(getattr(DataFrameWriter, method)),
        )
    assert values(summarize_shifts(assign_shifts(trips)), "trip_count") == [20, 30, 40]
    assert shuffled_rows == Counter({PICKUP: 90})
    assert (
        spark.catalog.listTables() == tables_before
        and conf_before.items() <= spark.conf.getAll.items()
    )


def test_period_too_large_for_one_task_produces_same_shifts(spark, monkeypatch):
    trips = silver(
        spark,
        [
            *make_shuttle_trips(12),
            *make_shuttle_trips(9, first_minute=2),
            *make_shuttle_trips(4, vendorid=2),
            trip(60, DAY),
        ],
    )
    expected = summarize_shifts(assign_shifts(trips))
    monkeypatch.setattr(fleet, "CROWDED_RIDES", 10)
    assigned_df = assign_shifts(trips)
    assert_same_rows(summarize_shifts(assigned_df), expected)
    assert assigned_df.where("shift < 0").count() == 22
    assert assigned_df.select("shift").distinct().count() == expected.count()


def test_skewed_hour_is_split_into_smaller_blocks_without_changing_pairs(spark):
    stand_expr = "if(id % 2 = 0, 0, id % 7) AS stand"
    time_expr = "timestamp_millis(if(id % 2 = 0, id * 100, id * 5000)) AS time"
    events = spark.range(36_000).selectExpr(
        "id", stand_expr, time_expr, "hash(id) > 0 AS is_demand"
    )
    block_seconds = estimate_block_seconds(events, "time", block_events=100)
    assert (
        events.groupBy("stand", time_bucket("time", block_seconds))
        .count()
        .where("count > 100")
        .count()
        == 0
    )
    actual, expected = (
        pair_last_in_first_out(events, ["stand"], ["id"], ["id"], 600, size)
        for size in (block_seconds, 3600)
    )
    pair_cols = ("id", "partner.id AS other")
    assert values(actual.selectExpr(*pair_cols), "id", "other") == values(
        expected.selectExpr(*pair_cols), "id", "other"
    )


def test_events_at_same_stack_depth_are_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events = spark.range(9_000).selectExpr(
        "id", "0 AS stand", "timestamp_seconds(id) time", "id % 2 = 1 AS is_demand"
    )
    paired_df = pair_last_in_first_out(
        events, ["stand"], ["id"], ["id"], 600, block_seconds=45
    )
    actual = paired_df.selectExpr(
        "id", "partner.id AS other", "spark_partition_id() AS task"
    ).toPandas()
    assert len(actual) == 9_000 and (actual.other == actual.id ^ 1).all()
    assert actual.task.value_counts().max() < len(actual) / 4


def test_every_trip_belongs_to_exactly_one_feasible_shift(spark, odd_city):
    expected_trips = expected_sql_frame(odd_city, "trips")
    assigned_df = assign_shifts(views.trips(spark, odd_city))
    trips = as_pandas(assigned_df).sort_values(PICKUP)
    shifts = as_pandas(summarize_shifts(assigned_df))
    assert (
        len(trips)
        == len(trips.drop_duplicates(list(TRIP_KEY)))
        == len(expected_trips)
        == shifts.trip_count.sum()
    )

    previous = trips.groupby("shift").shift()[~trips.opens_shift]
    current = trips[~trips.opens_shift]
    wait_seconds = (
        current[PICKUP] - previous[DROPOFF]
    ).dt.total_seconds() - current.empty_seconds
    assert wait_seconds.between(0, MAX_WAIT_SECONDS).all()
    assert (current.vendor_id == previous.vendor_id).all()
    assert (
        (current.pu_location_id == previous.do_location_id)
        | (current.empty_seconds > 0)
    ).all()

    shift_minutes = (shifts.shift_end - shifts.shift_start).dt.total_seconds() / 60
    assert list(
        shifts.occupied_minutes + shifts.empty_minutes + shifts.idle_minutes
    ) == pytest.approx(list(shift_minutes))
    assert shifts.shift_id.is_unique and len(shifts) < 0.7 * len(expected_trips)
