"""Check the silver and gold layer rules against hand-computed results."""

from datetime import date, datetime
from hashlib import sha256

import pytest

from lakestar.operators import lookup
from lakestar.plans.codes import to_code_dimension, to_date_dimension, with_codes_sk
from lakestar.plans.gold import build_star_view, to_dimension, to_fact
from lakestar.plans.silver import clean_locations, clean_trips
from lakestar.sources.files import read_raw
from lakestar.specs import CHARGES, DROPOFF, PICKUP
from tests.rows import NAN, make_df, reversal, silver, trip, values, write_rows, zone

KEY_OF_1 = sha256(b"1").hexdigest()
KEY_OF_2 = sha256(b"2").hexdigest()


def test_invalid_trips_are_dropped(spark):
    required_cols = [
        "vendorid",
        PICKUP,
        DROPOFF,
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "fare_amount",
    ]
    invalid_cases = [{name: None} for name in (*required_cols, "total_amount")]
    invalid_cases += [{"seconds": 0}, {"seconds": -1}]
    invalid_cases += [
        {"trip_distance": 0.0},
        {"fare_amount": -0.01},
        {"total_amount": -0.01},
    ]
    assert (
        silver(
            spark, [trip(i, **overrides) for i, overrides in enumerate(invalid_cases)]
        ).count()
        == 0
    )


def test_valid_edge_case_trips_are_retained(spark):
    edge_cases = [
        {"trip_distance": NAN},
        {"fare_amount": NAN},
        {"fare_amount": 0.0, "total_amount": 0.0},
    ]
    edge_cases += [
        {"seconds": 0.001},
        {"passenger_count": None},
        {"passenger_count": -1},
        {"tip_amount": -2.0},
    ]
    assert silver(
        spark, [trip(i, **overrides) for i, overrides in enumerate(edge_cases)]
    ).count() == len(edge_cases)


def test_trip_is_dropped_when_deduplication_selects_invalid_row(spark):
    rows = [
        trip(0),
        reversal(trip(0)),
        trip(1, fare_amount=12.0),
        trip(1, fare_amount=11.0),
        trip(1, fare_amount=NAN),
    ]
    assert values(silver(spark, rows), "fare_amount") == [11.0]


def test_defaults_are_applied_after_deduplication(spark):
    rows = [
        trip(0, **dict.fromkeys(CHARGES)),
        trip(0, extra=-1.0),
        trip(1, **dict.fromkeys(CHARGES, NAN)),
    ]
    assert values(silver(spark, rows), *CHARGES) == [(0.0,) * 8] * 2


def test_clean_trips_is_independent_of_session_time_zone(spark, configure, tmp_path):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    path = write_rows(
        tmp_path / "trips.parquet", [trip(datetime(2025, 11, 2, 0, 30), 9000)]
    )
    trips = clean_trips(read_raw(spark, path, "parquet"))
    assert values(trips, "trip_date", "trip_duration") == [(date(2025, 11, 2), 150.0)]


def test_location_is_dropped_when_deduplication_selects_incomplete_row(spark):
    rows = [
        zone(1, name="b"),
        zone(1, name="B"),
        zone(2),
        zone(2, borough=""),
        zone(3, service_zone=None),
        zone(None),
    ]
    locations = clean_locations(
        make_df(spark, [*rows, zone(4, "Unknown", "N/A", "N/A")])
    )
    assert values(locations, "location_id", "zone") == [(1, "B"), (4, "N/A")]


@pytest.fixture
def dimension(spark):
    locations = clean_locations(make_df(spark, [zone(1), zone(2, name="Mill")]))
    return to_dimension(locations.union(locations))


def test_dimension_has_one_surrogate_key_per_location_id(dimension):
    assert values(dimension, "location_id", "location_sk") == [
        (1, KEY_OF_1),
        (2, KEY_OF_2),
    ]


@pytest.mark.parametrize("fits", [True, False])
def test_lookups_preserve_all_trips_with_and_without_broadcast(
    spark, dimension, monkeypatch, fits
):
    monkeypatch.setattr(lookup, "fits_broadcast", lambda *_: fits)
    fact = to_fact(
        silver(spark, [trip(), trip(pulocationid=99), trip(dolocationid=99)]), dimension
    )
    keys = values(fact, "pu_location_sk", "do_location_sk")
    assert keys == [(None, KEY_OF_2), (KEY_OF_1, None), (KEY_OF_1, KEY_OF_2)]
    assert len(set(values(fact, "trip_sk"))) == 1
    view = build_star_view(fact, dimension)
    assert values(view, "pu_zone", "do_zone") == [
        (None, "Mill"),
        ("Harbour", None),
        ("Harbour", "Mill"),
    ]


def test_date_dimension_covers_full_months_and_accounts_for_dst(spark):
    dim_date = to_date_dimension(silver(spark, [trip()]))
    assert dim_date.count() == 30
    assert values(dim_date.filter("clock_hours != 24"), "day_name", "clock_hours") == [
        ("Sunday", 25.0)
    ]


def test_every_trip_joins_to_exactly_one_code_dimension_row(spark):
    code_overrides = [
        {"store_and_fwd_flag": " n"},
        {},
        {"payment_type": None},
        {"ratecodeid": None},
    ]
    trips = silver(
        spark, [trip(i, **overrides) for i, overrides in enumerate(code_overrides)]
    )
    joined_df = (
        with_codes_sk(trips)
        .select("codes_sk")
        .join(to_code_dimension(trips), "codes_sk")
    )
    expected = [
        ("Card", "Standard", 2),
        ("Card", "Standard", 2),
        ("Card", "Unknown", 1),
        ("Unknown", "Standard", 1),
    ]
    assert values(joined_df, "payment_name", "rate_name", "trip_count") == expected
