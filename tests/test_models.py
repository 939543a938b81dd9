"""Check the fitted models against exact solutions and on held-out trips."""

from datetime import datetime
from random import Random

import numpy as np
import pandas as pd
import pytest

from lakestar.analytics import fares, predictions, rhythms
from lakestar.analytics.anomalies import score_anomalies, trip_anomaly_scores
from lakestar.specs import PICKUP
from tests.compare import as_pandas, expected_sql_frame
from tests.rows import DAY, INFINITY, silver, trip, values


def test_fare_regression_matches_numpy_least_squares(spark, odd_city):
    trips = expected_sql_frame(odd_city, "plausible_trips").query("fare_amount <= 1000")
    trips_by_rate_code = {
        code: rows for code, rows in trips.groupby("rate_code_id") if len(rows) >= 30
    }
    fits = {
        row.rate_code_id: row[1:]
        for row in fares.fare_regression(spark, odd_city).collect()
    }
    assert fits.keys() == trips_by_rate_code.keys()
    for code, rows in trips_by_rate_code.items():
        design_matrix = np.column_stack(
            [np.ones(len(rows)), rows.trip_distance, rows.trip_duration]
        )
        coefficients = np.linalg.lstsq(design_matrix, rows.fare_amount)[0]
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - rows.fare_amount) ** 2))
        assert fits[code] == pytest.approx(
            (len(rows), *coefficients, rmse), rel=1e-7, abs=1e-5
        )


def test_flat_fare_has_zero_slopes_and_collinear_features_have_no_unique_fit(spark):
    flat_fare = [
        trip(n, 300 + n * n, trip_distance=1.0 + n, ratecodeid=2, fare_amount=70.1)
        for n in range(30)
    ]
    constant_speed = [
        trip(DAY + n, 180 * (n + 1), trip_distance=0.7 * (n + 1), fare_amount=3.0 + n)
        for n in range(30)
    ]
    fits = sorted(
        fares.fit_tariffs(
            silver(spark, [*flat_fare, *constant_speed, trip(-1, ratecodeid=3)])
        ).collect()
    )
    assert fits == [
        (1, 30, None, None, None, None),
        (2, 30, pytest.approx(70.1), 0, 0, 0),
    ]


def test_duration_model_outperforms_mean_pace_baseline(spark, city):
    trips = expected_sql_frame(city, "plausible_trips")
    train = trips[trips[PICKUP] < "2025-11-01"]
    holdout = trips[trips[PICKUP] >= "2025-11-01"]
    mean_pace = train.trip_duration.sum() / train.trip_distance.sum()
    scored = as_pandas(predictions.trip_duration_model(spark, city))
    assert len(scored) == len(holdout)
    mae = (scored.predicted_minutes - scored.trip_duration).abs().mean()
    assert (
        mae
        <= 0.8
        * (holdout.trip_distance * mean_pace - holdout.trip_duration).abs().mean()
    )


def test_tip_model_outperforms_base_rate(spark, city):
    card_trips = expected_sql_frame(city, "measurable_trips").query("payment_type == 1")
    is_train = card_trips[PICKUP] < "2025-11-01"
    scored = as_pandas(predictions.tip_propensity_model(spark, city))

    def log_loss(probability):
        return -np.mean(np.log(np.where(scored.tipped, probability, 1 - probability)))

    assert len(scored) == (~is_train).sum()
    assert log_loss(scored.tip_probability) <= 0.95 * log_loss(
        (card_trips.tip_amount[is_train] > 0).mean()
    )


@pytest.mark.parametrize("earlier_trips", [0, 1, 12])
def test_models_handle_small_training_sets_without_target_leakage(spark, earlier_trips):
    unseen_categories = {"vendorid": 9, "pulocationid": -4, "ratecodeid": None}
    holdout = [
        trip(0, 600, **unseen_categories),
        trip(0, 6000, tip_amount=0.0, total_amount=99.0, **unseen_categories),
    ]
    trips = silver(spark, holdout + [trip(-30 * DAY + i) for i in range(earlier_trips)])
    first, second = values(predictions.predict_durations(trips), "predicted_minutes")
    assert 0 < first == second < INFINITY
    first, second = values(predictions.predict_tipping(trips), "tip_probability")
    assert 0 < first == second < 1


def test_duration_model_learns_rare_location_effect_at_high_cardinality(spark):
    normal_trips = [
        trip(-30 * DAY + hour * 3600, pulocationid=zone_id)
        for zone_id in range(5_000)
        for hour in (0, 1)
    ]
    slow_trips = [
        trip(-30 * DAY + start, 3_000, pulocationid=-1) for start in range(20)
    ]
    holdout = [trip(0, pulocationid=zone_id) for zone_id in (-1, 1)]
    predicted = predictions.predict_durations(
        silver(spark, normal_trips + slow_trips + holdout)
    )
    assert dict(
        values(predicted, "pu_location_id", "predicted_minutes")
    ) == pytest.approx({-1: 50, 1: 10}, rel=0.05)


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, city):
    trips = expected_sql_frame(city, "trips")
    volumes = trips[
        (trips[PICKUP] >= "2025-09-01") & (trips[PICKUP] < "2025-11-24")
    ].pu_location_id.value_counts()
    hourly_counts = trips.groupby(
        ["pu_location_id", trips[PICKUP].dt.floor("h")]
    ).size()
    forecast = as_pandas(rhythms.zone_demand_forecast(spark, city))

    def get_pickups(lag_days):
        hours = pd.MultiIndex.from_arrays(
            [forecast.pu_location_id, forecast.hour_start - pd.Timedelta(days=lag_days)]
        )
        return hourly_counts.reindex(hours, fill_value=0).to_numpy()

    def rmse(predicted):
        return np.sqrt(np.mean((predicted - get_pickups(0)) ** 2))

    assert len(forecast) == 168 * len(volumes) and list(
        forecast.actual_pickups
    ) == list(get_pickups(0))
    assert forecast.forecast_pickups.between(0, 1000).all()
    assert rmse(forecast.forecast_pickups) <= min(
        rmse(get_pickups(7)), rmse(forecast.pu_location_id.map(volumes) / (12 * 168))
    )


def test_each_location_is_assigned_to_nearest_centroid(spark, city):
    trips = expected_sql_frame(city, "trips")
    counts = pd.crosstab(trips.pu_location_id, trips[PICKUP].dt.hour)
    profiles = counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 20]
    actual = (
        as_pandas(rhythms.zone_profile_clusters(spark, city))
        .set_index("pu_location_id")
        .sort_index()
    )
    centroids = profiles.groupby(actual.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(actual.index) == list(profiles.index) and len(centroids) == 4
    assert all(
        label == ids.min() for label, ids in actual.groupby("cluster_id").groups.items()
    )
    assert list(actual.centre_distance) == pytest.approx(distances.min(axis=1))
    assert (actual.centre_distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rows = [
        trip(datetime(2025, 11, 5, zone_id % 2), pulocationid=zone_id)
        for zone_id in range(1, 7)
    ]
    clusters = rhythms.cluster_daily_profiles(silver(spark, rows), min_trips=1)
    assert (
        values(clusters, "cluster_id", "centre_distance") == [(1, 0)] * 3 + [(2, 0)] * 3
    )


def make_metered_trip(
    start,
    miles,
    minutes_per_mile=5.0,
    fare_factor=1.0,
    tip=2.0,
    tolls=0.0,
    unexplained=0.0,
):
    fare = (3 + 3.5 * miles) * fare_factor
    amounts = {"fare_amount": fare, "tip_amount": tip, "tolls_amount": tolls}
    total = fare + tip + tolls + 1.5 + unexplained
    return trip(
        start,
        round(60 * miles * minutes_per_mile),
        trip_distance=miles,
        total_amount=total,
        **amounts,
    )


def test_only_injected_anomalies_are_flagged_with_expected_signals(spark):
    rng = Random(0)
    normal_trips = [
        make_metered_trip(
            n, rng.uniform(1.9, 2.9), rng.uniform(4, 6), tip=rng.uniform(0, 3)
        )
        for n in range(200)
    ]
    anomalies = {
        "not_finite": trip(-7, total_amount=INFINITY),
        "distance": make_metered_trip(-6, 40.0),
        "pace": make_metered_trip(-5, 2.0, minutes_per_mile=0.2),
        "fare": make_metered_trip(-4, 2.0, fare_factor=10),
        "tip": make_metered_trip(-3, 2.0, tip=200.0),
        "charges": make_metered_trip(-2, 2.0, tolls=300.0),
        "unexplained_total": make_metered_trip(-1, 2.0, unexplained=80),
    }
    flagged_df = score_anomalies(
        silver(spark, [*normal_trips, *anomalies.values()])
    ).where("is_anomaly")
    assert [signal for _, signal in values(flagged_df, PICKUP, "main_signal")] == list(
        anomalies
    )


def test_every_trip_has_finite_score_and_anomaly_rate_is_low(spark, odd_city):
    scored = as_pandas(trip_anomaly_scores(spark, odd_city))
    assert len(scored) == len(expected_sql_frame(odd_city, "trips"))
    assert (scored.main_signal != "not_finite").sum() == len(
        expected_sql_frame(odd_city, "measurable_trips")
    )
    assert np.isfinite(scored.anomaly_score).all()
    assert 0 < scored.is_anomaly.mean() < 0.02
