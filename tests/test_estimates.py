"""Check that approximate aggregations stay within their stated error bounds."""

import pytest

from lakestar.analytics import estimates
from lakestar.operators.schema import enforce_schema
from lakestar.specs import DROPOFF, PICKUP, ROUTE, TRIP_KEY, TRIPS
from tests.compare import expected_sql_frame
from tests.rows import make_df, with_file_month, trip


@pytest.fixture(scope="module")
def raw(odd_city):
    return expected_sql_frame(odd_city, "judged_raw_rows")


def test_duration_quantiles_are_within_rank_error(spark, odd_city, raw):
    trips = raw[raw.pu_location_id.notna() & (raw[PICKUP] < raw[DROPOFF])]
    minutes = (
        trips[DROPOFF].dt.floor("s") - trips[PICKUP].dt.floor("s")
    ).dt.total_seconds() / 60
    groups = {None: minutes, **dict(list(minutes.groupby(trips.pu_location_id)))}
    actual = estimates.approx_duration_quantiles(spark, odd_city).collect()
    assert {row.pu_location_id: row.row_count for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        durations = groups[row.pu_location_id].to_numpy()
        for name, q in estimates.DURATION_QUANTILES.items():
            assert row[name] in durations
            assert (durations < row[name]).sum() <= (q + 0.002) * row.row_count + 1
            assert (durations <= row[name]).sum() >= (q - 0.002) * row.row_count - 1


def test_distinct_counts_are_within_five_percent(spark, odd_city, raw):
    keyed_rows = raw[raw.has_key]
    pickup_dates = keyed_rows[PICKUP].dt.date
    rows_by_period = {("total", None): keyed_rows}
    for grain, period_starts in (
        ("day", pickup_dates),
        ("month", pickup_dates.map(lambda day: day.replace(day=1))),
    ):
        rows_by_period.update(
            {(grain, start): rows for start, rows in keyed_rows.groupby(period_starts)}
        )
    actual = {
        row[:2]: row
        for row in estimates.approx_distinct_trips(spark, odd_city).collect()
    }
    assert actual.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        exact_counts = tuple(
            len(rows.drop_duplicates(list(key))) for key in (TRIP_KEY, ROUTE)
        )
        assert actual[period].row_count == len(rows)
        assert actual[period][3:] == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_heavy_route_estimates_are_within_error_bounds(spark, odd_city, raw):
    counts = raw.value_counts(["file_month", *ROUTE])
    totals = counts.groupby("file_month").transform("sum")
    actual = {
        row[:3]: row for row in estimates.approx_heavy_routes(spark, odd_city).collect()
    }
    assert (
        set(counts.index[counts >= 0.002 * totals])
        <= actual.keys()
        <= set(counts.index[counts >= 0.001 * totals])
    )
    for route, row in actual.items():
        assert row.file_rows == totals[route]
        assert abs(row.estimated_rows - counts[route]) <= 0.001 * row.file_rows


def test_heavy_route_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    base_df = enforce_schema(
        make_df(spark, with_file_month([trip()])), TRIPS.fields, keep=["file_month"]
    )
    df = base_df.selectExpr(
        "file_month", "do_location_id", "explode(sequence(1, 200000)) AS n"
    ).repartition(8)
    routes_df = df.selectExpr(
        "*",
        "CASE WHEN n <= 400 THEN -1 WHEN n < 600 THEN -2 ELSE n END AS pu_location_id",
    )
    (actual,) = estimates.estimate_heavy_routes(routes_df).collect()
    assert (actual.pu_location_id, actual.estimated_rows) == (
        -1,
        pytest.approx(400, abs=200),
    )
