"""Model tests on small synthetic datasets with known patterns and invalid values."""

import math
import random
import statistics

import pytest

from tests.rows import (
    NAN,
    at,
    collect_column,
    events,
    make_df,
    points,
    collect_dicts,
    stored,
    values,
)
from tripstrata import schemas
from tripstrata.jobs import predictions
from tripstrata.models import anomalies, demand, point_speed, trip_regression
from tripstrata.sources.tables import Table, read_layer

CUTOFF = at(days=20)


@pytest.fixture(scope="module")
def trips() -> list[dict]:
    """Generate trips that take twice as long after noon, with fares based on distance and duration."""
    rng = random.Random(1)
    rows = []
    for row_no in range(1500):
        pickup = at(rng.uniform(0, 30 * 86_400))
        miles = rng.uniform(1, 20)
        zone = rng.randrange(1, 4)
        seconds = miles * (200 if pickup.hour >= 12 else 100) * rng.gauss(1, 0.03)
        rows.append(
            {
                "row_no": row_no,
                "pickup_datetime": pickup,
                "pulocationid": zone,
                "trip_miles": miles,
                "trip_time": int(seconds),
                "base_passenger_fare": (2 + miles + seconds / 120) * rng.gauss(1, 0.03),
                "latitude": 21 + zone / 5 + rng.gauss(0, 0.005),
                "longitude": 106 + rng.gauss(0, 0.005),
                "speed": rng.gauss(35, 5),
            }
        )
    return rows


OUTLIER_ROWS = [
    {
        "row_no": 2000,
        "pickup_datetime": at(days=25),
        "trip_miles": 1e300,
        "trip_time": 2**62,
        "speed": NAN,
    },
    {
        "row_no": 2001,
        "pickup_datetime": at(days=25),
        "trip_miles": 1e-300,
        "trip_time": 1,
        "speed": -1.0,
    },
]
INVALID_ROWS = [{"row_no": 3000}, OUTLIER_ROWS[0] | {"row_no": 3001, "trip_miles": NAN}]


@pytest.mark.parametrize(
    ("job", "model"),
    [
        (predictions.predict_trip_time, trip_regression.TRIP_TIME),
        (predictions.predict_fare, trip_regression.FARE),
    ],
)
def test_trip_models_predict_holdout_trips(spark, tmp_path, trips, job, model):
    trips_df = make_df(spark, schemas.TRIP_RECORD, trips + OUTLIER_ROWS + INVALID_ROWS)
    target = Table(str(tmp_path / "predictions"))
    model_dir = str(tmp_path / "model")
    metrics = job(
        spark, stored(trips_df, tmp_path / "trips"), CUTOFF, model_dir, target
    )
    scored = values(read_layer(spark, target))
    holdout_ids = [
        trip["row_no"]
        for trip in trips + OUTLIER_ROWS
        if trip["pickup_datetime"] >= CUTOFF
    ]
    assert [row[0] for row in scored] == holdout_ids
    assert all(0 < predicted < math.inf for _, _, predicted in scored)
    assert (
        statistics.median(abs(p / label - 1) for _, label, p in scored if label) < 0.04
    )
    assert metrics["median_absolute"] == pytest.approx(
        statistics.median(abs(p - label) for _, label, p in scored if label), rel=0.05
    )

    # Check for target leakage: the saved model must give the same predictions when the labels change.
    label_col = (
        "trip_time" if model is trip_regression.TRIP_TIME else "base_passenger_fare"
    )
    relabelled_df = make_df(
        spark,
        schemas.TRIP_RECORD,
        (trips[row_no] | {label_col: 7} for row_no in holdout_ids[:-2]),
    )
    rescored = values(model.score(relabelled_df, model_dir), "row_no", model.predicted)
    assert rescored == [(row_no, predicted) for row_no, _, predicted in scored[:-2]]


@pytest.mark.parametrize("rate", [250_000, 0.0001])
def test_fare_accuracy_is_independent_of_currency_scale(spark, tmp_path, trips, rate):
    converted = (
        trip | {"base_passenger_fare": trip["base_passenger_fare"] * rate}
        for trip in trips
    )
    trips_df = make_df(spark, schemas.TRIP_RECORD, converted)
    trip_regression.FARE.train(trips_df, str(tmp_path))
    scored = values(trip_regression.FARE.score(trips_df, str(tmp_path)))
    assert (
        statistics.median(abs(predicted / label - 1) for _, label, predicted in scored)
        < 0.04
    )


def test_speed_model_learns_location_hour_and_vehicle_effects(
    spark, tmp_path, either_scale
):
    rng = random.Random(1)
    rows = []
    for _ in range(4000):
        event_time = at(rng.uniform(0, 30 * 86_400))
        town = rng.randrange(3)
        vehicle = rng.randrange(4)
        speed = (
            20 + 10 * town + 8 * (event_time.hour < 6) + 3 * vehicle + rng.gauss(0, 1)
        )
        rows.append(
            {
                "event_time": event_time,
                "latitude": 21.0 + town,
                "vehicle_id": f"V{vehicle}",
                "speed": speed,
            }
        )
    unseen = [
        {"event_time": CUTOFF, "latitude": -80.0, "vehicle_id": None, "speed": s}
        for s in (None, NAN, -1.0)
    ]
    source = stored(
        points(spark, *unseen, {"event_time": None}, {"speed": 1e300}, *rows),
        tmp_path / "points",
    )
    target = Table(str(tmp_path / "predictions"))
    metrics = predictions.predict_point_speed(
        spark, source, CUTOFF, str(tmp_path / "model"), target
    )
    assert metrics["rows"] == sum(row["event_time"] >= CUTOFF for row in rows)
    assert metrics["mean_absolute"] < 1.6
    unlabelled = values(
        read_layer(spark, target).filter("known_speed IS NULL"), "id", "predicted_speed"
    )
    assert [id_ for id_, _ in unlabelled] == [1, 2, 3] and all(
        20 < speed < 50 for _, speed in unlabelled
    )


def test_training_fails_without_valid_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="train"):
        trip_regression.FARE.train(
            make_df(spark, schemas.TRIP_RECORD, OUTLIER_ROWS), str(tmp_path / "model")
        )
    with pytest.raises(ValueError, match="train"):
        point_speed.train(points(spark, {"speed": None}), str(tmp_path / "model"))


def test_forecast_learns_zone_seasonality_without_data_leakage(spark):
    def make_pickups(zone, days, hour, count):
        return [
            {"pickup_location_id": zone, "event_time": at(days=d, hours=hour)}
            for d in days
        ] * count

    history = (
        make_pickups(1, range(21), 8, 30)
        + make_pickups(2, range(21), 17, 30)
        + make_pickups(-1, [1], 0, 5)
    )
    holdout = (
        make_pickups(1, [21], 8, 4)
        + make_pickups(3, [22], 0, 9)
        + make_pickups(1, [28], 8, 9)
    )
    forecast = demand.forecast_zone_demand(
        events(spark, *history, *holdout), at(days=21)
    )
    rows = {(zone, hour): trip_counts for zone, hour, *trip_counts in values(forecast)}
    assert len(rows) == 2 * 168 and sum(actual for actual, _ in rows.values()) == 4
    assert rows[1, at(days=21, hours=8)] == [4, pytest.approx(30, rel=0.1)]
    assert (
        rows[1, at(days=21, hours=17)][1] < 2 and rows[1, at(days=21, hours=3)][1] == 0
    )
    history_only = demand.forecast_zone_demand(events(spark, *history), at(days=21))
    assert collect_column(history_only, "forecast_trips") == pytest.approx(
        collect_column(forecast, "forecast_trips")
    )


def test_forecast_ignores_one_off_spikes(spark):
    weekly = [{"event_time": at(days=day)} for day in (0, 7, 14)] * 10
    spikes = [
        {"event_time": at(days=7)},
        {"event_time": at(days=9), "pickup_location_id": 2},
    ] * 2500
    forecast = demand.forecast_zone_demand(events(spark, *weekly, *spikes), at(days=21))
    assert forecast.count() == 2 * 168 and sum(
        collect_column(forecast, "forecast_trips")
    ) == pytest.approx(10)


def test_injected_anomalies_get_highest_scores(spark, trips, either_scale):
    base_trip = trips[0]
    overrides_by_reason = {
        "fare": {"base_passenger_fare": base_trip["base_passenger_fare"] * 20},
        "duration": {"trip_time": base_trip["trip_time"] * 300},
        "position": {"latitude": base_trip["latitude"] + 0.3},
        "speed": {"speed": 240.0},
        "miles": {"trip_miles": 0.0},
    }
    injected = [
        base_trip | overrides | {"row_no": 5000 + n}
        for n, overrides in enumerate(overrides_by_reason.values())
    ]
    scores = anomalies.trip_anomaly_scores(
        make_df(spark, schemas.TRIP_RECORD, trips + injected + INVALID_ROWS[:1])
    )
    ranked = sorted(collect_dicts(scores), key=lambda row: -row["anomaly_score"])
    assert len(ranked) == len(trips) + 6 and all(
        math.isfinite(row["anomaly_score"]) for row in ranked
    )
    assert {row["row_no"]: row["main_reason"] for row in ranked[:5]} == dict(
        enumerate(overrides_by_reason, start=5000)
    )
