import json
import math
import random
from itertools import accumulate

import pytest

from tests.promises import check_tracks, group_rows
from tests.rows import NAN, at, make_df, points, collect_dicts, stored, values
from tripstrata import schemas
from tripstrata.jobs import sharing
from tripstrata.sources.geojson import read_tracks
from tripstrata.sources.tables import Table, read_layer

FIELDS = (
    "hvfhs_license_num",
    "pickup_datetime",
    "pulocationid",
    "dolocationid",
    "base_passenger_fare",
)


def reference_release(trips: list[tuple], min_vehicles: int) -> tuple[dict, int]:
    """Return the expected metrics for each released group key and the number of withheld trips."""
    remaining = [trip for trip in trips if None not in trip[:4] and min(trip[2:4]) > 0]
    released = {}
    grains = {
        "route_hour": lambda trip: (trip[1].replace(minute=0), trip[2], trip[3]),
        "route_day": lambda trip: (trip[1].replace(hour=0, minute=0), trip[2], trip[3]),
        "zone_day": lambda trip: (trip[1].replace(hour=0, minute=0), trip[2], None),
        "day": lambda trip: (trip[1].replace(hour=0, minute=0), None, None),
    }
    for grain, key_fn in grains.items():
        groups = group_rows(remaining, key_fn)
        remaining = []
        for group_key, group in groups.items():
            vehicle_count = len({trip[0] for trip in group})
            fares = [t[4] for t in group if 0 < (t[4] or 0) < math.inf]
            if vehicle_count < min_vehicles:
                remaining += group
            else:
                released[grain, *group_key] = (
                    len(group),
                    vehicle_count,
                    sum(fares) / len(fares) if fares else None,
                )
    return released, len(remaining)


@pytest.mark.parametrize("least", [2, 5])
def test_each_trip_is_released_once_at_finest_anonymous_grain_or_withheld(
    spark, tmp_path, least
):
    rng = random.Random(least)
    vehicle_ids = ["A", "a", "A ", "", "B", "C", "D", None]

    def random_zone() -> int:
        return int(rng.paretovariate(0.9))

    fares = rng.choices([1.5, 4.0, 0.0, NAN, math.inf, None], k=1200)
    trips = [
        (
            rng.choice(vehicle_ids),
            at(minutes=rng.randrange(3000)),
            random_zone(),
            random_zone(),
            fare,
        )
        for fare in fares
    ]
    trips += [("FLEET", at(days=9), 1, 1, 2.0)] * 600 + [
        (vehicle_id, at(days=5), 1, 1, -1.0) for vehicle_id in vehicle_ids
    ]
    trips += [("A", None, 1, 1, 1.0), ("A", at(), 0, 1, 1.0), ("A", at(), 1, None, 1.0)]
    source = stored(
        make_df(
            spark, schemas.TRIP_RECORD, (dict(zip(FIELDS, trip)) for trip in trips)
        ),
        tmp_path / "trips",
    )
    target, (expected, withheld_count) = Table(
        str(tmp_path / "release")
    ), reference_release(trips, least)
    report = dict(
        values(
            sharing.release_anonymous_trips(spark, source, target, least),
            "grain",
            "trip_count",
        )
    )
    released_rows = values(read_layer(spark, target))
    assert (
        len(released_rows) == len(expected)
        and {row[:4]: row[4:] for row in released_rows} == expected
    )
    assert report.pop("withheld") == withheld_count >= 600 and len(report) == 4
    assert sum(report.values()) == sum(metrics[0] for metrics in expected.values())


def test_track_export_preserves_shape_and_drops_redundant_points(
    spark, tmp_path, either_scale
):
    rng = random.Random(1)
    rows = [
        {"vehicle_id": '"é"\n', "event_time": at(0.000001)},
        {"vehicle_id": None},
        {"latitude": NAN},
    ]
    for vehicle_id, point_count, step_stddev in (
        ("FLEET", 600, 0.002),
        ("a", 200, 0.01),
        ("", 2, 0.0),
        ("parked", 300, 0.0),
    ):
        walk = accumulate(
            complex(rng.gauss(0, step_stddev), rng.gauss(0, step_stddev))
            for _ in range(point_count)
        )
        for step, position in enumerate(walk):
            event_time = at(minutes=step // 3 * 10)
            rows.append(
                {
                    "vehicle_id": vehicle_id,
                    "event_time": event_time,
                    "longitude": position.real,
                    "latitude": position.imag,
                }
            )
    source_df = points(spark, *rows)
    output_dir = tmp_path / "tracks"
    report_df = sharing.export_vehicle_tracks(
        spark, stored(source_df, tmp_path / "points"), str(output_dir)
    )
    tracks = collect_dicts(read_tracks(spark, str(output_dir)))
    check_tracks(collect_dicts(source_df), tracks)
    assert values(report_df) == [(6, 1103, sum(len(track["path"]) for track in tracks))]
    features = [
        json.loads(line)
        for part in output_dir.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    geometry_types = {
        feature["properties"]["vehicle_id"]: feature["geometry"]["type"]
        for feature in features
    }
    assert geometry_types.pop(rows[0]["vehicle_id"]) == "Point" and set(
        geometry_types.values()
    ) == {"LineString"}


def test_sharing_jobs_handle_empty_input(spark, tmp_path):
    trips = stored(make_df(spark, schemas.TRIP_RECORD, []), tmp_path / "trips")
    target = Table(str(tmp_path / "release"))
    assert (
        sharing.release_anonymous_trips(spark, trips, target).isEmpty()
        and read_layer(spark, target).isEmpty()
    )
    points_table = stored(points(spark), tmp_path / "points")
    assert values(
        sharing.export_vehicle_tracks(spark, points_table, str(tmp_path / "tracks"))
    ) == [(0, 0, 0)]
