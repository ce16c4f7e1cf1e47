"""Test spatial operators against brute-force reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests import spheroid
from tests.rows import NAN, at, collect_column, make_df, points, collect_dicts, values
from tripstrata import schemas
from tripstrata.models.standby import choose_standby_positions
from tripstrata.operators import districts, encounters, maps, nearest, radius
from tripstrata.settings import MIN_SLICE_ROWS

INVALID_POINTS = [
    {"latitude": None},
    {"longitude": NAN},
    {"latitude": 106.6, "longitude": 21.0},
]
SITES = [
    (1, 21.0, 106.6, 700.0),
    (2, 21.0, 106.6, 700.0),
    (3, 21.0, 106.6, 0.0),
    (4, 0.0, 180.0, 900.0),
    (5, 89.9995, -120.0, 600.0),
    (6, 30.0, 100.0, 7_000_000.0),
    (7, -40.0, 20.0, 1e30),
]
INVALID_SITES = [
    (8, None, 1.0, 9e9),
    (9, 106.6, 21.0, 9e9),
    (10, 21.0, 106.6, -1.0),
    (11, 21.0, 106.6, NAN),
]


def generate_points(count: int) -> list[dict]:
    """Generate points around a town, the antimeridian and the North Pole, plus many duplicates with distinct IDs."""
    rng = random.Random(count)

    def random_position() -> tuple[float, float]:
        dlat = rng.uniform(-0.01, 0.01)
        dlon = rng.uniform(-0.01, 0.01)
        return rng.choice(
            [
                (21 + dlat, 106.6 + dlon),
                (dlat, (dlon + 360) % 360 - 180),
                (90 - abs(dlat), dlon * 18_000),
            ]
        )

    rows = [
        dict(zip(("latitude", "longitude"), random_position()))
        | {
            "vehicle_id": f"V{max(rng.randrange(-20, 60), 0)}",
            "event_time": at(100 * rng.randrange(-9, 9)),
        }
        for _ in range(count)
    ]
    rows += [
        {"vehicle_id": "V0", "event_time": at(), "latitude": 21.0, "longitude": 106.6}
    ] * (count // 3)
    return [row | {"id": point_id} for point_id, row in enumerate(rows, start=100)]


def distance_to_site(row: dict, site: tuple) -> float:
    return spheroid.metres(row["latitude"], row["longitude"], site[1], site[2])


def test_batch_radius_search_matches_brute_force(spark, either_scale):
    rows = generate_points(300)
    rows[0]["event_time"] = None
    expected = []
    for site in SITES:
        hits = [row for row in rows if distance_to_site(row, site) <= site[3]]
        hits.sort(
            key=lambda row: (row["event_time"] or at(days=999), row["id"]), reverse=True
        )
        expected += [
            (site[0], rank, row["id"], len(hits))
            for rank, row in enumerate(hits[:20], start=1)
        ]
    sites_df = make_df(spark, schemas.SITE, SITES + INVALID_SITES)
    result_df = radius.batch_radius_search(
        points(spark, *INVALID_POINTS, *rows), sites_df, limit=20
    )
    assert values(result_df, "site_id", "row_rank", "id", "hit_count") == expected
    assert {row[0] for row in expected} == {site[0] for site in SITES}


def test_radius_search_uses_spheroidal_not_spherical_distance(spark):
    points_df = points(spark, {"latitude": 21.009}, {"longitude": 106.60963})
    assert values(radius.radius_search(points_df), "latitude") == [(21.009,)]
    sites_df = make_df(spark, schemas.SITE, [(1, 21.0, 106.6, 1000.0)])
    assert collect_column(radius.batch_radius_search(points_df, sites_df), "id") == [1]
    assert radius.batch_radius_search(points_df, sites_df.limit(0)).isEmpty()


@pytest.mark.parametrize("limit", [5, 100])
def test_nearest_vehicles(spark, either_scale, limit):
    rows = generate_points(150) + [
        {
            "id": point_id,
            "vehicle_id": vehicle_id,
            "event_time": at(),
            "latitude": 21.0,
            "longitude": 106.6,
        }
        for point_id, vehicle_id in enumerate(["b", "B", "a"], start=10)
    ]
    latest = {
        row["vehicle_id"]: row
        for row in sorted(rows, key=lambda r: (r["event_time"], r["id"]))
    }
    expected = []
    for site in SITES:
        ranked = sorted(
            (distance_to_site(row, site), vehicle_id, row["id"])
            for vehicle_id, row in latest.items()
        )
        expected += [
            (site[0], rank, vehicle_id, point_id, pytest.approx(distance_m, abs=1e-3))
            for rank, (distance_m, vehicle_id, point_id) in enumerate(
                ranked[:limit], start=1
            )
        ]
    sites_df = make_df(spark, schemas.SITE, SITES + INVALID_SITES[:2])
    assert (
        values(
            nearest.nearest_vehicles(
                points(spark, *INVALID_POINTS, *rows), sites_df, limit
            )
        )
        == expected
    )


def test_nearest_vehicles_in_dense_cluster(spark):
    uniform = random.Random(1).uniform
    rows = [
        {
            "vehicle_id": f"V{n}",
            "latitude": 21 + uniform(0, 0.002),
            "longitude": 106.6 + uniform(0, 0.002),
        }
        for n in range(3000)
    ]
    site = (1, 21.001, 106.601, None)
    result_df = nearest.nearest_vehicles(
        points(spark, *rows), make_df(spark, schemas.SITE, [site])
    )
    expected = [
        row["vehicle_id"]
        for row in sorted(rows, key=lambda row: distance_to_site(row, site))[:5]
    ]
    assert values(result_df, "row_rank", "vehicle_id") == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize("leaf_pairs", [4, 1 << 14])
def test_nearby_vehicles(spark, either_scale, monkeypatch, leaf_pairs):
    monkeypatch.setattr(encounters, "_LEAF_PAIRS", leaf_pairs)
    rows = generate_points(900)
    expected = []
    for row in rows:
        nearby_vehicle_ids = [
            other["vehicle_id"]
            for other in rows
            if other["vehicle_id"] != row["vehicle_id"]
            and abs(other["latitude"] - row["latitude"]) < 0.005
            and abs((other["event_time"] - row["event_time"]).total_seconds()) <= 300
            and spheroid.between(row, other) <= 500
        ]
        expected.append(
            (row["id"], len(nearby_vehicle_ids), len(set(nearby_vehicle_ids)))
        )
    points_df = points(
        spark, *INVALID_POINTS, {"vehicle_id": None}, {"event_time": None}, *rows
    )
    assert values(encounters.count_nearby_vehicles(points_df)) == expected


def test_nearby_vehicles_when_only_large_blocks_are_skewed(spark, configure):
    rng = random.Random(1)
    rows = [
        {
            "vehicle_id": f"V{rng.randrange(300)}",
            "event_time": at(rng.randrange(-4000, 4000)),
            "latitude": 21 + rng.uniform(-0.03, 0.03),
            "longitude": 106.6 + rng.uniform(-0.03, 0.03),
        }
        for _ in range(5000)
    ]
    unsplit_counts = values(encounters.count_nearby_vehicles(points(spark, *rows)))
    configure(MIN_SLICE_ROWS.key, 400)
    assert (
        values(encounters.count_nearby_vehicles(points(spark, *rows))) == unsplit_counts
    )


def test_skewed_vehicle_in_one_block_is_split_across_tiles_and_counted_once(
    spark, configure, monkeypatch
):
    skewed_df = spark.range(3000).selectExpr(
        "id",
        "IF(id < 2900, 'fleet', string(id)) AS vehicle_id",
        "timestamp_micros(id * 1000) AS event_time",
        "21 + id % 251 * 1e-6 AS latitude",
        "106.6D AS longitude",
    )
    configure(MIN_SLICE_ROWS.key, 1)
    tiled_dfs = []
    original_tile_fn = encounters._tile_crowds
    monkeypatch.setattr(encounters, "_REPORTS_PER_PROBE", 1)
    monkeypatch.setattr(
        encounters,
        "_tile_crowds",
        lambda *args: tiled_dfs.append(original_tile_fn(*args)) or tiled_dfs[0],
    )
    assert values(
        encounters.count_nearby_vehicles(skewed_df).drop("id").distinct()
    ) == [(100, 100), (2999, 100)]
    assert (
        tiled_dfs[0]
        .filter("vehicle_id = 'fleet' AND weight > 0")
        .select("report_share")
        .distinct()
        .count()
        > 2
    )


def test_dense_cluster_is_counted_without_materializing_pairs(spark):
    dense_df = spark.range(60_000).selectExpr(
        "id",
        "string(id % 20000) AS vehicle_id",
        "timestamp_micros(id * 1000) AS event_time",
        "21 + id % 251 * 1e-6 AS latitude",
        "106.6 + id % 241 * 1e-6 AS longitude",
    )
    assert values(encounters.count_nearby_vehicles(dense_df).drop("id").distinct()) == [
        (59_997, 19_999)
    ]


def make_ring(*vertices):
    return [{"longitude": x, "latitude": y} for x, y in vertices]


def holds(boundary: list[dict], x: float, y: float) -> bool:
    inside = False
    for a, b in zip(boundary, [*boundary[1:], boundary[0]]):
        (x1, y1), (x2, y2) = a.values(), b.values()
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def test_district_assignment(spark, either_scale):
    uniform = random.Random(1).uniform
    star_polar_coords = [(uniform(0.2, 2), n * math.tau / 400) for n in range(400)]
    valid_districts = [
        (
            3,
            "Star",
            make_ring(
                *((r * math.cos(a), r * math.sin(a)) for r, a in star_polar_coords)
            ),
        ),
        (4, "", make_ring((0, 0), (0, 3), (3, 3), (3, 2), (1, 2), (1, 0), (0, 0))),
        (5, "Bow tie", make_ring((-3, -3), (0, 0), (-3, 0), (0, -3))),
        (6, None, make_ring((-50, -80), (-50, -2.5), (170, -2.5))),
    ]
    invalid_districts = [
        (0, "No outline", None),
        (1, "A line", make_ring((-9, -9), (9, 9))),
        (2, "A hole in it", make_ring((-9, -9), (9, -9), (NAN, 9), (-9, 9))),
        (-1, "A null in it", [*make_ring((-9, -9), (9, -9), (9, 9)), None]),
    ]
    coords = [(uniform(-3.5, 3.5), uniform(-3.5, 3.5)) for _ in range(3000)]
    expected = []
    for point_id, coord in enumerate(coords, start=1):
        district_id, name = next(
            ((i, n) for i, n, b in valid_districts if holds(b, *coord)), (None, None)
        )
        expected.append((point_id, district_id, name or "Chưa gán"))
    invalid_coords = [
        (None, 0.0),
        (NAN, 0.0),
        (0.0, NAN),
        (math.inf, 0.1),
        (1e300, 0.1),
    ]
    expected += [
        (len(coords) + n, None, "Chưa gán") for n in range(1, len(invalid_coords) + 1)
    ]
    points_df = points(
        spark,
        *(
            {"longitude": x, "latitude": y, "district_name": "old"}
            for x, y in coords + invalid_coords
        ),
    )
    assigned_df = districts.assign_districts(
        points_df, make_df(spark, schemas.DISTRICT, valid_districts + invalid_districts)
    )
    assert values(assigned_df, "id", "district_id", "district_name") == expected
    assert {row[1] for row in expected} == {3, 4, 5, 6, None}


def test_unmatched_points_are_grouped_under_null_district(spark):
    points_df = points(
        spark,
        {"speed": 10.0},
        {"speed": 20.0, "vehicle_id": None},
        {"latitude": NAN, "speed": 90.0},
    )
    traffic_df = districts.district_hourly_speed(
        points_df, make_df(spark, schemas.DISTRICT, [])
    )
    assert values(traffic_df) == [(None, 0, 3, 1, 40.0, 20.0)]


def test_density_grid_at_map_bounds(spark):
    points_df = points(
        spark,
        *INVALID_POINTS,
        {"latitude": 0.0, "longitude": 180.0, "speed": NAN},
        {"latitude": 85.0, "longitude": -180.0},
        {"latitude": 85.01},
    )
    assert values(maps.map_density_grid(points_df, zooms=(0, 3))) == [
        (0, 0, 0, 2, 30.0),
        (3, 0, 0, 1, 30.0),
        (3, 7, 4, 1, None),
    ]


def test_sample_is_uniform_weighted_and_independent_of_partitioning(spark):
    points_df = points(spark, *INVALID_POINTS, *[{}] * 4000, *[{"latitude": -0.01}] * 7)
    sample_df = maps.sample_map_points(points_df, per_cell=400)
    assert Counter(values(sample_df, "cell_y", "weight")) == {
        (420, 10.0): 400,
        (-1, 1.0): 7,
    }
    sampled_ids = collect_column(sample_df, "id")
    assert sampled_ids == collect_column(
        maps.sample_map_points(points_df.repartition(7), per_cell=400), "id"
    )
    assert (
        len(set(sampled_ids)) == 407
        and 160 < sum(point_id <= 2000 for point_id in sampled_ids) < 240
    )


def test_hotspots_merge_connected_cells_without_wrapping_at_antimeridian(
    spark, either_scale
):
    connected = [(n % 2, n - 20) for n in range(40)]
    isolated = [(5, -36_000), (5, 35_999), (3, 0)]
    cells = (connected + isolated) * 3 + [(2, 0)] * 2
    points_df = points(
        spark,
        *(
            {"latitude": (y + 0.5) / 200, "longitude": (x + 0.5) / 200}
            for y, x in cells
        ),
    )
    expected = [(*cell, 3, 0, -20, 40, 120) for cell in connected] + [
        (*cell, 3, *cell, 1, 3) for cell in isolated
    ]
    assert values(maps.hotspot_regions(points_df)) == sorted(expected)


@pytest.mark.parametrize("spread", [0.01, 1e-9])
def test_standby_positions_are_cluster_centroids(spark, spread):
    rng = np.random.default_rng(1)
    towns = np.array([[21.0, 106.0], [21.5, 106.5], [22.0, 105.8]])
    coords = towns[rng.integers(3, size=600)] + rng.normal(0, spread, (600, 2))
    points_df = points(
        spark,
        *INVALID_POINTS,
        {"latitude": 0.0},
        *({"latitude": y, "longitude": x} for y, x in coords),
    )
    clusters = collect_dicts(
        choose_standby_positions(points_df, count=6).orderBy("cluster_no")
    )
    centroids = [(row["latitude"], row["longitude"]) for row in clusters]
    assert [row["cluster_no"] for row in clusters] == [1, 2, 3, 4, 5, 6]
    assert centroids == sorted(set(centroids))
    squared_distances = ((coords[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for index, row in enumerate(clusters):
        members = coords[squared_distances.argmin(axis=1) == index]
        assert row["point_count"] == len(members)
        assert math.dist(members.mean(axis=0), centroids[index]) <= 0.002
    assert squared_distances.min(axis=1).mean() < 2 * spread**2


def test_each_position_is_a_centroid_when_fewer_positions_than_clusters(spark):
    points_df = points(
        spark, *[{"latitude": 21.1}] * 3, {"latitude": 21.100001}, {"latitude": 21.0}
    )
    assert values(choose_standby_positions(points_df)) == [
        (1, 21.0, 106.6, 1),
        (2, pytest.approx(21.1, abs=1e-12), pytest.approx(106.6, abs=1e-12), 3),
        (3, 21.100001, 106.6, 1),
    ]
    assert choose_standby_positions(points_df.limit(0)).isEmpty()
