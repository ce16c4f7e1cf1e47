"""Test operators on time-ordered vehicle tracks against pure-Python reference implementations."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest

from tests import spheroid
from tests.rows import NAN, at, events, make_df, points, collect_dicts, values
from tripstrata import schemas
from tripstrata.operators import activity, tracks

INVALID_POINTS = [
    {"vehicle_id": None},
    {"event_time": None},
    {"latitude": None},
    {"latitude": NAN, "speed": NAN},
]
SITES = [
    (1, 21.0, 106.6, 900.0),
    (2, 21.005, 106.6, 2500.0),
    (3, 21.0, 106.6, 400_000.0),
    (4, None, 0.0, 5.0),
]


@pytest.fixture(scope="module")
def history() -> list[dict]:
    """Return valid points for three vehicle IDs, skewed towards one with tied timestamps and many duplicates."""
    rng = random.Random(1)
    rows = [
        {
            "vehicle_id": rng.choice(["fleet"] * 5 + ["Fleet", ""]),
            "event_time": at(
                600 * rng.randrange(100, 190) + rng.choice([0, 0, 0, 1e-6])
            ),
            "latitude": 21 + rng.choice([0.01] * 9 + [3]) * rng.uniform(-1, 1),
            "longitude": 106.6 + rng.uniform(-0.01, 0.01),
            "speed": rng.choice([50.0, rng.uniform(50, 70), rng.uniform(30, 90)]),
        }
        for _ in range(400)
    ]
    duplicate = {
        "vehicle_id": "fleet",
        "event_time": at(72_000),
        "latitude": 21.0,
        "longitude": 106.6,
        "speed": 55.0,
    }
    rows += [duplicate] * 200
    return [
        row | {"id": point_id}
        for row, point_id in zip(rows, rng.sample(range(1000, 9000), len(rows)))
    ]


@pytest.fixture
def table(spark, history, either_scale):
    return points(spark, *INVALID_POINTS, *history).repartition(3)


def group_by_vehicle(history: list[dict]) -> list[list[dict]]:
    sorted_rows = sorted(
        history, key=lambda row: (row["vehicle_id"], row["event_time"], row["id"])
    )
    return [
        list(track) for _, track in groupby(sorted_rows, lambda row: row["vehicle_id"])
    ]


def elapsed_seconds(earlier: dict, later: dict) -> float:
    return (later["event_time"] - earlier["event_time"]).total_seconds()


def test_position_jumps(table, history):
    expected = sorted(
        (
            later["id"],
            earlier["id"],
            elapsed_seconds(earlier, later),
            pytest.approx(distance_m, abs=1e-3),
        )
        for track in group_by_vehicle(history)
        for earlier, later in pairwise(track)
        if (distance_m := spheroid.between(earlier, later))
        > 1000 + 55 * elapsed_seconds(earlier, later)
    )
    assert values(tracks.position_jumps(table).drop("vehicle_id")) == expected


def test_daily_distance(table, history):
    expected = []
    for track in group_by_vehicle(history):
        for day, rows in groupby(track, lambda row: row["event_time"].date()):
            distances = [spheroid.between(*segment) for segment in pairwise(rows)]
            total_distance_m = pytest.approx(
                sum(distance for distance in distances if distance <= 200_000), abs=1e-2
            )
            skipped_count = sum(distance > 200_000 for distance in distances)
            expected.append(
                (
                    track[0]["vehicle_id"],
                    day,
                    len(distances) + 1,
                    total_distance_m,
                    skipped_count,
                )
            )
    assert values(tracks.vehicle_daily_distance(table)) == expected


def test_speeding_episodes(table, history):
    runs = []
    for track in group_by_vehicle(history):
        for previous, row in pairwise([None, *track]):
            if row["speed"] > 50:
                if not (
                    previous
                    and previous["speed"] > 50
                    and elapsed_seconds(previous, row) <= 600
                ):
                    runs.append([])
                runs[-1].append(row)
    expected = sorted(
        (
            run[0]["id"],
            run[0]["event_time"],
            run[-1]["event_time"],
            len(run),
            max(r["speed"] for r in run),
        )
        for run in runs
        if elapsed_seconds(run[0], run[-1]) > 0
    )
    assert (
        values(tracks.speeding_episodes(table, max_gap_seconds=600).drop("vehicle_id"))
        == expected
    )


def test_site_visits(spark, table, history):
    expected = []
    for site_id, latitude, longitude, radius in SITES[:3]:
        centre = {"latitude": latitude, "longitude": longitude}
        for track in group_by_vehicle(history):
            rows_with_next_time = zip(
                track, [*(row["event_time"] for row in track[1:]), None]
            )
            for inside, run in groupby(
                rows_with_next_time,
                lambda pair: spheroid.between(pair[0], centre) <= radius,
            ):
                if inside:
                    rows, next_times = zip(*run)
                    visit_times = (
                        rows[0]["event_time"],
                        rows[-1]["event_time"],
                        next_times[-1],
                    )
                    expected.append((site_id, rows[0]["id"], *visit_times, len(rows)))
    visits_df = tracks.site_visits(table, make_df(spark, schemas.SITE, SITES))
    assert values(visits_df.drop("vehicle_id")) == sorted(expected)


def test_rolling_speed(table, history):
    expected = []
    for track in group_by_vehicle(history):
        for row in track:
            window_speeds = [
                other["speed"]
                for other in track
                if 0 <= elapsed_seconds(other, row) <= 3600
            ]
            expected.append(
                (
                    row["id"],
                    len(window_speeds),
                    pytest.approx(sum(window_speeds) / len(window_speeds)),
                )
            )
    assert values(
        tracks.rolling_speed(table), "id", "window_count", "rolling_speed"
    ) == sorted(expected)


def test_rolling_speed_is_unaffected_by_outlier_outside_window(spark):
    points_df = points(
        spark,
        {"speed": 1e300},
        {"event_time": at(3601), "speed": 0.1},
        {"speed": math.inf},
    )
    assert values(tracks.rolling_speed(points_df), "id", "rolling_speed") == [
        (1, 1e300),
        (2, 0.1),
    ]


def test_resampling_forward_fills_gaps_only_within_a_day(spark):
    readings = [(82_800, 10.0), (83_699, 20.0), (85_500, 40.0), (88_200, 50.0)]
    points_df = points(
        spark,
        *INVALID_POINTS,
        *({"event_time": at(time), "speed": speed} for time, speed in readings),
    )
    assert values(tracks.resample_speed_series(points_df).drop("vehicle_id")) == [
        (at(82_800), 2, 15.0),
        (at(83_700), 0, 15.0),
        (at(84_600), 0, 15.0),
        (at(85_500), 1, 40.0),
        (at(88_200), 1, 50.0),
    ]


@pytest.fixture(scope="module")
def trips() -> list[dict]:
    rng = random.Random(2)
    return [
        {
            "vehicle_id": rng.choice(["fleet"] * 4 + ["car"]),
            "event_time": at(60 * rng.randrange(1000, 2000)),
            "trip_time": rng.choice([60.9, 120.0, 300.0, 60.0 * rng.randrange(1, 20)]),
        }
        for _ in range(300)
    ] + [{"vehicle_id": "all day", "event_time": at(days=1), "trip_time": 86_400.0}] * 3


INVALID_DURATION_ROWS = [
    {"trip_time": duration} for duration in (None, NAN, 0.0, 0.9, -60.0, 86_401.0)
]


def count_active_trips_per_minute(trips: list[dict]) -> dict:
    vehicles_by_minute = defaultdict(list)
    for trip in trips:
        for minute in range(int(trip["trip_time"]) // 60):
            vehicles_by_minute[trip["event_time"] + timedelta(minutes=minute)].append(
                trip["vehicle_id"]
            )
    return vehicles_by_minute


def test_busy_time(spark, trips, either_scale):
    counts_by_vehicle_day: dict[tuple[str, date], list[int]] = defaultdict(list)
    for minute, vehicle_ids in count_active_trips_per_minute(trips).items():
        for vehicle_id in set(vehicle_ids):
            counts_by_vehicle_day[vehicle_id, minute.date()].append(
                vehicle_ids.count(vehicle_id)
            )
    expected = sorted(
        (*key, 60.0 * len(counts), max(counts))
        for key, counts in counts_by_vehicle_day.items()
    )
    assert (
        values(
            activity.vehicle_busy_time(events(spark, *trips, *INVALID_DURATION_ROWS))
        )
        == expected
    )


def test_busy_time_preserves_fractional_seconds_across_midnight(spark):
    first_day, second_day = collect_dicts(
        activity.vehicle_busy_time(
            events(spark, {"event_time": at(86_399.75), "trip_time": 1.0})
        ).orderBy("busy_date")
    )
    assert (first_day["busy_seconds"], second_day["busy_seconds"]) == (0.25, 0.75)


def test_active_trips(spark, trips):
    expected = sorted(
        (minute, len(vehicle_ids), len(set(vehicle_ids)))
        for minute, vehicle_ids in count_active_trips_per_minute(trips).items()
        if minute.minute % 5 == 0
    )
    assert (
        values(activity.active_trips(events(spark, *trips, *INVALID_DURATION_ROWS)))
        == expected
    )
