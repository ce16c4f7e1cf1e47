import random

import pytest
from pyspark.sql import functions as F

from tests import spheroid
from tests.rows import NAN, collect_column, make_df, points, collect_dicts
from tripstrata.functions import geodesy
from tripstrata.operators.radius import points_within_radius

PAIR_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"
HALF_MERIDIAN = 20_003_931.4586


def compute_distances(spark, pairs, distance_fn=geodesy.distance) -> list[float]:
    endpoints = geodesy.make_point("lon1", "lat1"), geodesy.make_point("lon2", "lat2")
    return [
        row["m"]
        for row in collect_dicts(
            make_df(spark, PAIR_SCHEMA, pairs).select(
                distance_fn(*endpoints).alias("m")
            )
        )
    ]


def random_pairs(count: int, max_offset_degrees: float) -> list[tuple]:
    uniform = random.Random(max_offset_degrees).uniform
    pairs = []
    for _ in range(count):
        lat, lon = uniform(-90, 90), uniform(-180, 180)
        other_lat = max(
            -90, min(90, lat + uniform(-max_offset_degrees, max_offset_degrees))
        )
        pairs.append(
            (
                lat,
                lon,
                other_lat,
                (lon + uniform(-max_offset_degrees, max_offset_degrees) + 180) % 360
                - 180,
            )
        )
    return pairs


def test_known_distances(spark):
    expected = {
        (21, 106.6, 21, 106.6): 0.0,
        (21, 106.6, 21.009, 106.6): 996.454,
        (21, 106.6, 21, 106.60963): 1001.235,
        (0, 0, 0, 1): 111_319.491,
        (0, 0, 1, 0): 110_574.389,
        (0, 179.999, 0, -179.999): 222.639,
        (89.999, 0, 89.999, 180): 223.388,
        (0, 0, 0, 90): 10_018_754.171,
        (1e-12, 0, -1e-13, 90): 10_018_754.171,
        (90, 0, 90, 77): 0.0,
    }
    assert compute_distances(spark, expected) == pytest.approx(
        list(expected.values()), abs=1e-3
    )


def test_antipodal_distances(spark):
    expected = {
        (0, 0, 0, 180): HALF_MERIDIAN,
        (90, 0, -90, 0): HALF_MERIDIAN,
        (21, 106.6, -21, -73.4): HALF_MERIDIAN,
        # The nearly antipodal example in Karney's "Algorithms for geodesics".
        (-30, 0, 29.9, 179.8): 19_989_832.8276,
    }
    assert compute_distances(spark, expected) == pytest.approx(
        list(expected.values()), abs=1e-3
    )


def test_nearly_antipodal_distances_are_continuous(spark):
    uniform = random.Random(1).uniform
    start_lats = [uniform(-90, 90) * uniform(0, 1) ** 6 for _ in range(500)]
    pairs = [
        (lat, 0, -lat + uniform(-0.5, 0.5) * uniform(0, 1) ** 6, 180 - uniform(0, 1.5))
        for lat in start_lats
    ]
    # A shift of 1e-6 degrees is at most 0.112 m, which bounds the change in distance.
    perturbed_pairs = [
        (lat1, lon1, lat2, lon2 - 1e-6) for lat1, lon1, lat2, lon2 in pairs
    ]
    distances = compute_distances(spark, pairs)
    assert distances == pytest.approx(
        compute_distances(spark, perturbed_pairs), abs=0.112, rel=0
    )
    assert 19.7e6 < min(distances) and max(distances) <= HALF_MERIDIAN + 1e-3


@pytest.mark.parametrize("degrees", [0.001, 1.6, 5, 150])
def test_distance_matches_reference_within_one_millimetre(spark, degrees):
    pairs = [
        pair for pair in random_pairs(600, degrees) if spheroid.metres(*pair) < 19e6
    ]
    assert compute_distances(spark, pairs) == pytest.approx(
        [spheroid.metres(*p) for p in pairs], abs=1e-3, rel=0
    )


def test_short_distance_stays_within_error_bound(spark):
    pairs = [
        pair for degrees in (2, 10, 60, 180) for pair in random_pairs(500, degrees)
    ]
    pairs += [
        (0, 0, 0, 180),
        (0, 0, 0.5, 179.5),
        (0, 0, 0, 179),
        (90, 0, -90, 0),
        (45, 0, -45, 180),
    ]

    def compute_error_margin(a, b):
        approx_distance = geodesy.short_distance(a, b)
        return geodesy.short_distance_error(approx_distance) - F.abs(
            approx_distance - geodesy.distance(a, b)
        )

    assert min(compute_distances(spark, pairs, compute_error_margin)) >= 0


def test_distance_is_null_for_invalid_coordinates(spark):
    assert (
        compute_distances(
            spark, [(None, 0, 0, 0), (NAN, 0, 0, 0), (0, 0, 91, 0), (0, 0, 0, -181)]
        )
        == [None] * 4
    )


@pytest.mark.parametrize(
    ("latitude", "longitude", "metres"),
    [
        (21, 106.6, 900),
        (0, 180, 900),
        (0, -179.999, 900),
        (89.999, 40, 900),
        (-60, 170, 3e6),
        (5, 5, 3e7),
    ],
)
def test_bounding_box_keeps_all_points_within_radius(
    spark, latitude, longitude, metres
):
    uniform = random.Random(1).uniform
    nearby_points = [
        {
            "latitude": max(
                -90, min(90, latitude + uniform(-1, 1) * min(metres / 7e4, 80))
            ),
            "longitude": (
                longitude
                + uniform(-1, 1) * (90 if latitude > 89 else min(metres / 4e4, 90))
                + 180
            )
            % 360
            - 180,
        }
        for _ in range(300)
    ]
    invalid_points = [
        {"latitude": None},
        {"latitude": NAN},
        {"longitude": longitude + 360},
    ]
    expected = [
        point_id
        for point_id, point in enumerate(nearby_points, start=1)
        if spheroid.metres(latitude, longitude, *point.values()) <= metres
    ]
    assert expected
    matches_df = points_within_radius(
        points(spark, *nearby_points, *invalid_points), latitude, longitude, metres
    )
    assert collect_column(matches_df, "id") == expected


def test_radius_search_rejects_invalid_centre(spark):
    with pytest.raises(ValueError):
        points_within_radius(points(spark), 106.6, 21.0, 1000)
