"""Tests that indexed tables preserve all rows, have balanced blocks and skip irrelevant blocks on read."""

import random
import re
from datetime import date

import pytest

from tests.promises import check_place_blocks, check_vehicle_blocks
from tests.rows import NAN, at, collect_column, points, collect_dicts, stored, values
from tests.spheroid import between
from tripstrata import schemas
from tripstrata.functions.geodesy import Area
from tripstrata.jobs import dashboard, indexes
from tripstrata.operators import blocks
from tripstrata.operators.dashboard import Selection
from tripstrata.sources.csv_files import read_csv
from tripstrata.sources.tables import Table, read_layer

EDGE_CASE_ROWS = [
    {"latitude": None, "vehicle_id": None},
    {"longitude": NAN, "vehicle_id": None, "event_time": None},
    {"latitude": 106.6, "longitude": 21.0, "vehicle_id": ""},
    {"latitude": 90.0, "longitude": 180.0, "vehicle_id": "FLEET", "event_time": None},
    {
        "latitude": 0.0,
        "longitude": -179.9999,
        "vehicle_id": "v7",
        "geom": {"x": 1.0, "y": 2.0, "srid": 3},
    },
    {
        "latitude": -0.0,
        "longitude": 179.9999,
        "vehicle_id": "V7 ",
        "district_name": "a\nb",
        "speed": NAN,
    },
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> dict[str, Table]:
    """Build skewed tables: a third of the rows duplicate one FLEET point, and a sixth are other FLEET points."""
    rng = random.Random(1)
    base_dir = tmp_path_factory.mktemp("indexes")
    random_rows = [
        {
            "vehicle_id": "FLEET" if n % 4 == 0 else f"V{n % 100}",
            "event_time": at(days=rng.random() * 10),
            "latitude": rng.gauss(21, 0.2),
            "longitude": rng.gauss(106.6, 0.2),
        }
        for n in range(2000)
    ]
    unindexed = stored(
        points(spark, *random_rows, *[{"vehicle_id": "FLEET"}] * 1000, *EDGE_CASE_ROWS),
        base_dir / "plain",
    )
    by_location = Table(str(base_dir / "place"))
    by_vehicle = Table(str(base_dir / "vehicle"))
    indexes.index_points_by_place(spark, unindexed, by_location, 25)
    indexes.index_points_by_vehicle(spark, unindexed, by_vehicle, 25)
    return {"plain": unindexed, "place": by_location, "vehicle": by_vehicle}


def get_scanned_blocks(df) -> set[int]:
    return {int(re.search(r"block_no=(\d+)", file)[1]) for file in df.inputFiles()}


@pytest.mark.parametrize("pack", [blocks.pack_by_place, blocks.pack_by_vehicle])
def test_block_boundaries_require_one_count_and_one_scan(
    spark, tables, count_reads, pack
):
    read_counts = count_reads(tables["plain"])
    pack(read_layer(spark, tables["plain"]), 25)
    assert read_counts.value["v7"] == 2


def test_both_layouts_preserve_values_and_split_skewed_keys(spark, tables):
    original = repr(collect_dicts(read_layer(spark, tables["plain"]).orderBy("id")))
    for layout in ("place", "vehicle"):
        assert (
            repr(
                collect_dicts(
                    read_layer(spark, tables[layout], schemas.SERVING).orderBy("id")
                )
            )
            == original
        )
    bounds = check_place_blocks(
        collect_dicts(indexes.read_blocks(spark, tables["place"])), 25
    )
    index = values(indexes.read_index(spark, tables["place"]))
    assert {row[0]: row[2:] for row in index} == bounds | {0: (None,) * 4} and sum(
        row[1] for row in index
    ) == 3006
    check_vehicle_blocks(
        collect_dicts(indexes.read_blocks(spark, tables["vehicle"])), 25
    )


@pytest.mark.parametrize(("count", "wanted"), [(0, 4), (3, 64), (60_000, 7)])
def test_packing_handles_row_counts_below_block_count_and_above_sample_size(
    spark, count, wanted
):
    df = spark.range(count).selectExpr(
        "id",
        "IF(id % 3 = 0, 21D, id % 1009 / 100D) AS latitude",
        "IF(id % 3 = 0, 5D, id % 997 / 100D) AS longitude",
        "IF(id % 3 = 0, NULL, string(id % 50)) AS vehicle_id",
        "timestamp_seconds(id % 2) AS event_time",
    )
    check_place_blocks(collect_dicts(blocks.pack_by_place(df, wanted)), wanted)
    check_vehicle_blocks(collect_dicts(blocks.pack_by_vehicle(df, wanted)), wanted)


@pytest.mark.parametrize(
    ("area", "most_blocks", "is_inhabited"),
    [
        (Area(21.2, 21.25, 106.3, 106.4), 4, True),
        (Area.around(0, 180, 50), 2, True),
        (Area(-50, -40, 0, 10), 0, False),
    ],
)
def test_read_area_scans_only_intersecting_blocks(
    spark, tables, area, most_blocks, is_inhabited
):
    pruned, full_scan = (
        indexes.read_area(spark, tables[layout], area)
        for layout in ("place", "vehicle")
    )
    assert (ids := collect_column(pruned.rows, "id")) == collect_column(
        full_scan.rows, "id"
    ) and bool(ids) == is_inhabited
    assert (
        len(get_scanned_blocks(pruned.rows)) == round(25 * pruned.share) <= most_blocks
        and full_scan.share == 1
    )


@pytest.mark.parametrize(
    ("vehicle", "first", "last", "most_blocks"),
    [
        ("V7", None, None, 2),
        (None, None, None, 1),
        ("FLEET", date(2026, 1, 4), date(2026, 1, 4), 2),
        ("FLEET", date(2026, 1, 9), None, 2),
        ("FLEET", None, date(2026, 1, 1), 10),
        ("FLEET", None, None, 14),
        ("zz", None, None, 0),
    ],
)
def test_read_vehicle_prunes_blocks(spark, tables, vehicle, first, last, most_blocks):
    vehicle_rows = [
        row
        for row in collect_dicts(read_layer(spark, tables["plain"]))
        if row["vehicle_id"] == vehicle
    ]
    if first or last:
        timestamped = (row for row in vehicle_rows if row["event_time"])
        vehicle_rows = [
            row
            for row in timestamped
            if (first or date.min) <= row["event_time"].date() <= (last or date.max)
        ]
    result = indexes.read_vehicle(spark, tables["vehicle"], vehicle, first, last)
    assert collect_column(result.rows, "id") == sorted(
        row["id"] for row in vehicle_rows
    )
    assert (
        len(get_scanned_blocks(result.rows)) == round(25 * result.share) <= most_blocks
    )


def test_dashboard_jobs_use_indexes_and_match_unindexed_results(
    spark, tables, tmp_path, caplog
):
    def run_jobs(spatial_table: Table, vehicle_table: Table) -> list:
        dashboard.export_points_csv(
            spark,
            vehicle_table,
            str(tmp_path / "csv"),
            Selection("V7", date_from=date(2026, 1, 5)),
        )
        return [
            values(read_csv(spark, str(tmp_path / "csv"))),
            values(dashboard.radius_search(spark, spatial_table, 21.2, 106.4, 5000)),
            values(
                dashboard.vehicle_speed_series(
                    spark, vehicle_table, "FLEET", date(2026, 1, 3), date(2026, 1, 4)
                )
            ),
        ]

    caplog.set_level("INFO", indexes.log.name)
    expected = run_jobs(tables["plain"], tables["plain"])
    assert all(expected) and run_jobs(tables["place"], tables["vehicle"]) == expected
    assert len(re.findall(r"Opening [1-6] of 2[56] blocks", caplog.text)) == 3


def test_explore_serving_table_writes_all_matches_with_all_columns(
    spark, tables, tmp_path
):
    target = Table(str(tmp_path / "hits"))
    report = dashboard.explore_serving_table(
        spark, tables["place"], target, 21.0, 106.6, 1
    )
    assert values(report.groupBy("section", "total_rows").count()) == [
        ("hit", 1000, 1000),
        ("preview", 3006, 5),
    ]
    matches_df = read_layer(spark, target)
    assert matches_df.columns[:8] == schemas.SERVING.names
    assert values(matches_df, "row_rank", "id") == list(
        enumerate(range(3000, 2000, -1), start=1)
    )
    unlimited_df = dashboard.radius_search(
        spark, tables["place"], 21.0, 106.6, 1, limit=None
    )
    assert collect_column(unlimited_df, "row_rank") == collect_column(
        matches_df, "row_rank"
    )


LAYOUTS = {
    "place": (
        indexes.index_points_by_place,
        indexes.extend_place_index,
        blocks.place_bounds,
    ),
    "vehicle": (
        indexes.index_points_by_vehicle,
        indexes.extend_vehicle_index,
        blocks.vehicle_bounds,
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_index_extension_appends_balanced_blocks_without_rewriting_files(
    spark, tables, tmp_path, layout
):
    (build_index, extend_index, compute_bounds), target = LAYOUTS[layout], Table(
        str(tmp_path / "blocks")
    )
    serving_df = read_layer(spark, tables["plain"])
    build_index(
        spark, stored(serving_df.filter("id <= 1500"), tmp_path / "earlier"), target, 10
    )
    file_mtimes = {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "blocks").glob("block_no=*/*.parquet")
    }
    assert [extend_index(spark, tables["plain"], target) for _ in range(2)] == [1506, 0]
    assert file_mtimes == {file: file.stat().st_mtime_ns for file in file_mtimes}
    assert values(read_layer(spark, target, schemas.SERVING)) == values(serving_df)
    index = indexes.read_index(spark, target)
    assert values(index) == values(compute_bounds(indexes.read_blocks(spark, target)))
    assert set(collect_column(index.filter("block_no > 10"), "row_count")) == {136, 137}
    area = Area(21.2, 21.25, 106.3, 106.4)
    result, predicate = {
        "place": (indexes.read_area(spark, target, area), area.holds()),
        "vehicle": (indexes.read_vehicle(spark, target, "V7"), "vehicle_id = 'V7'"),
    }[layout]
    assert (
        collect_column(result.rows, "id")
        == collect_column(serving_df.filter(predicate), "id")
        and result.share < 0.25
    )


def test_rerun_completes_interrupted_index_extension(spark, tables, tmp_path):
    serving_df = read_layer(spark, tables["plain"])
    target = Table(str(tmp_path / "blocks"))
    initial_table = stored(serving_df.filter("id <= 1500"), tmp_path / "earlier")
    indexes.index_points_by_place(spark, initial_table, target, 4)
    # Simulate a failure during file commit: some new rows are written, but the index is stale.
    serving_df.filter("id > 1500 AND id % 3 = 0 AND id <= 3000").write.parquet(
        f"{target.path}/block_no=5"
    )
    assert indexes.extend_place_index(spark, tables["plain"], target) == 1006
    assert values(read_layer(spark, target, schemas.SERVING)) == values(serving_df)
    assert (
        indexes.read_area(spark, target, Area(-90, 90, -180, 180)).rows.count() == 3003
    )
    with pytest.raises(ValueError, match="no longer has"):
        indexes.extend_place_index(spark, initial_table, target)
    with pytest.raises(ValueError, match="another kind"):
        indexes.extend_vehicle_index(spark, tables["plain"], target)
    with pytest.raises(ValueError, match="partitioned by block_no"):
        indexes.extend_place_index(spark, tables["plain"], initial_table)


@pytest.mark.parametrize(
    ("latitude", "longitude", "count", "most_blocks"),
    [
        (21.2, 106.4, 20, 4),
        (21, 106.6, 7, 14),
        (0, 179.99995, 2, 25),
        (-60, 100, 5, 25),
        (90, 0, 5000, 25),
    ],
)
def test_nearest_points_match_brute_force_ranking(
    spark, tables, caplog, latitude, longitude, count, most_blocks
):
    valid_rows = collect_dicts(
        read_layer(spark, tables["plain"]).filter(Area(-90, 90, -180, 180).holds())
    )
    ranked = sorted(
        (between({"latitude": latitude, "longitude": longitude}, row), row["id"])
        for row in valid_rows
    )
    expected_metres, expected_ids = zip(*ranked[:count])
    caplog.set_level("INFO", indexes.log.name)
    for layout in ("place", "plain"):
        result = dashboard.nearest_points(
            spark, tables[layout], latitude, longitude, count
        )
        _, actual_ids, actual_metres = zip(
            *values(result, "row_rank", "id", "distance_m")
        )
        assert actual_ids == expected_ids and actual_metres == pytest.approx(
            expected_metres, abs=0.01
        )
    assert max(map(int, re.findall(r"Opening (\d+) of", caplog.text))) <= most_blocks
