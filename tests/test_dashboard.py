import logging
import math
from datetime import date

import pytest

from tests.rows import NAN, at, collect_column, make_df, points, stored, values
from tripstrata import schemas
from tripstrata.jobs import dashboard as jobs
from tripstrata.operators import dashboard
from tripstrata.operators.dashboard import Selection
from tripstrata.operators.ordering import number_in_file_order
from tripstrata.sources import csv_files
from tripstrata.sources.csv_files import read_csv
from tripstrata.sources.tables import Lake, read_layer

FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)


@pytest.fixture
def served(spark):
    return points(
        spark,
        {"speed": 20.0},
        {"speed": 40.0, "event_time": at(86_399.5), "district_name": ""},
        {
            "vehicle_id": "B",
            "speed": 60.0,
            "event_time": at(days=1),
            "district_name": "D1",
        },
        {
            "vehicle_id": "B",
            "speed": 30.0,
            "event_time": at(days=1),
            "district_name": " ",
        },
        {"vehicle_id": "C", "speed": NAN, "event_time": at(days=2)},
        {"vehicle_id": None, "speed": -1.0, "event_time": None, "latitude": NAN},
        {"vehicle_id": "D", "speed": 500.0, "longitude": None},
    )


def test_load_points_fills_missing_districts_and_nulls_nan_speeds(served):
    assert values(dashboard.load_points(served), "id", "speed", "district_name") == [
        (1, 20.0, "Chưa gán"),
        (2, 40.0, "Chưa gán"),
        (3, 60.0, "D1"),
        (4, 30.0, " "),
        (5, None, "Chưa gán"),
        (6, -1.0, "Chưa gán"),
    ]


def test_filter_controls_use_all_points_with_coordinates(served):
    points_df = dashboard.load_points(served)
    assert values(dashboard.vehicle_options(points_df)) == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]
    assert values(dashboard.filter_bounds(points_df)) == [
        (-1.0, 60.0, FIRST, date(2026, 1, 3))
    ]
    extremes_df = dashboard.vehicle_extremes(points_df)
    for build_control in (dashboard.vehicle_options, dashboard.filter_bounds):
        assert values(build_control(extremes_df)) == values(build_control(points_df))
    assert values(dashboard.filter_bounds(points_df.limit(0))) == [
        (0.0, 100.0, None, None)
    ]


@pytest.mark.parametrize(
    ("selection", "ids"),
    [
        (Selection(), [1, 2, 3, 4]),
        (Selection(vehicle_id="B"), [3, 4]),
        (Selection(vehicle_id="b"), []),
        (Selection(speed_min=30, speed_max=40), [2, 4]),
        (Selection(speed_min=40, speed_max=NAN), [2, 3]),
        (Selection(speed_min=40, speed_max=30), []),
        (Selection(date_from=FIRST, date_to=FIRST), [1, 2]),
        (Selection(date_from=SECOND), [1, 2, 3, 4]),
        (Selection(date_from=SECOND, date_to=date.max), [3, 4]),
    ],
)
def test_filters(served, selection, ids):
    assert collect_column(dashboard.filter_points(served, selection), "id") == ids


def test_saved_filter_kpis_match_individually_applied_filters(
    spark, served, either_scale
):
    selections = {
        -70: Selection(),
        0: Selection(vehicle_id="*"),
        63: Selection("A", NAN, 20.0),
        64: Selection(None, 30.0, None, SECOND, None),
        10**15: Selection(None, None, None, SECOND, FIRST),
        7: Selection("B", None, None, SECOND, SECOND),
    }
    filters = make_df(
        spark,
        schemas.SAVED_FILTER,
        ({"filter_id": n} | vars(s) for n, s in selections.items()),
    )
    expected = [
        (
            filter_id,
            *values(dashboard.kpi_summary(dashboard.filter_points(served, selection)))[
                0
            ][:4],
        )
        for filter_id, selection in sorted(selections.items())
    ]
    assert (
        values(dashboard.saved_filter_kpis(dashboard.filter_points(served), filters))
        == expected
    )


def test_panels(served):
    filtered_df = dashboard.filter_points(served)
    assert values(dashboard.kpi_summary(filtered_df)) == [
        (4, 2, 37.5, at(days=1), "2026-01-02 00:00:00")
    ]
    assert values(dashboard.kpi_summary(filtered_df.limit(0))) == [
        (0, 0, 0.0, None, "N/A")
    ]
    assert values(dashboard.hourly_counts(filtered_df)) == [(0, 3), (23, 1)]
    assert values(dashboard.top_vehicles(filtered_df, 1)) == [(1, "A", 2)]
    assert values(dashboard.latest_records(filtered_df, 3), "row_rank", "speed") == [
        (1, 30.0),
        (2, 60.0),
        (3, 40.0),
    ]
    assert values(dashboard.speed_series(filtered_df, "B"), "row_rank", "speed") == [
        (1, 60.0),
        (2, 30.0),
    ]
    assert dashboard.speed_series(filtered_df, "unknown").isEmpty()


def test_ranking_sorts_null_timestamps_first(served):
    ranked_df = dashboard.rank_newest_first(dashboard.load_points(served))
    assert [id_ for _, id_ in values(ranked_df, "row_rank", "id")] == [6, 5, 4, 3, 2, 1]


def test_histogram(spark):
    def compute_histogram(*speeds, **options):
        df = points(spark, *({"speed": speed} for speed in speeds))
        return values(dashboard.speed_histogram(df, **options))

    assert compute_histogram(0.0, 1.0, 5.0, 10.0, math.inf, bins=2) == [
        (0, 0.0, 5.0, 2),
        (1, 5.0, 10.0, 2),
    ]
    assert compute_histogram(7.0, 7.0) == [(0, 7.0, 7.0, 2)]
    assert compute_histogram(-1.0, 10.0, 19.0, bin_width=10) == [
        (-1, -10.0, 0.0, 1),
        (1, 10.0, 20.0, 2),
    ]
    assert compute_histogram() == []


def test_map_label_formatting(spark):
    df = points(
        spark,
        {"latitude": -1e-7, "longitude": 1e10, "speed": 0.125},
        {"speed": math.inf},
    )
    labels = values(
        dashboard.map_points(df), "latitude_text", "longitude_text", "speed_text"
    )
    assert labels == [("0.00000", "10000000000.00000", "0.12")]
    assert collect_column(
        dashboard.format_values(points(spark, {"speed": None})), "speed_text"
    ) == [None]


def test_cube(spark):
    df = points(
        spark,
        {},
        {"event_time": at(days=1), "speed": 60.0},
        {"vehicle_id": None, "speed": 0.0},
    )
    assert values(dashboard.dashboard_cube(df).drop("latest_event_time")) == [
        ("all", None, None, 3, 1, 30.0),
        ("date", None, FIRST, 2, 1, 15.0),
        ("date", None, SECOND, 1, 1, 60.0),
        ("vehicle", None, None, 1, 0, 0.0),
        ("vehicle", "A", None, 2, 1, 45.0),
        ("vehicle_date", None, FIRST, 1, 0, 0.0),
        ("vehicle_date", "A", FIRST, 1, 1, 30.0),
        ("vehicle_date", "A", SECOND, 1, 1, 60.0),
    ]
    assert dashboard.dashboard_cube(df.limit(0)).isEmpty()


def test_refresh_writes_every_panel_and_clears_stale_rows(
    spark, served, tmp_path, caplog
):
    report = Lake(str(tmp_path / "report"))

    def count_panel_rows():
        panels = (panel_dir.name for panel_dir in (tmp_path / "report").iterdir())
        return {name: read_layer(spark, report.table(name)).count() for name in panels}

    jobs.refresh_dashboard(
        spark, stored(served, tmp_path / "points"), report, Selection("B"), table_rows=1
    )
    row_counts = count_panel_rows()
    assert row_counts == {
        "vehicle_options": 3,
        "filter_bounds": 1,
        "kpi_summary": 1,
        "speed_histogram": 2,
        "hourly_counts": 1,
        "top_vehicles": 1,
        "latest_records": 1,
        "map_points": 2,
        "speed_series": 2,
    }
    with caplog.at_level(logging.WARNING):
        jobs.refresh_dashboard(
            spark, stored(served.limit(0), tmp_path / "empty"), report
        )
    assert "no located points" in caplog.text
    assert count_panel_rows() == dict.fromkeys(row_counts, 0) | {
        "filter_bounds": 1,
        "kpi_summary": 1,
    }


@pytest.mark.parametrize(("latitude", "scans"), [(21.0, 4), (NAN, 6)])
def test_refresh_scans_table_four_times_unless_latest_coordinates_are_invalid(
    spark, tmp_path, monkeypatch, latitude, scans
):
    rows = [
        {
            "event_time": at(n),
            "speed": n % 50.0,
            "latitude": latitude if n > 900 else 21.0,
        }
        for n in range(5000)
    ]
    table = stored(points(spark, *rows), tmp_path / "points")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    serving_df = read_layer(spark, table)
    report = Lake(str(tmp_path / "report"))
    monkeypatch.setattr(
        jobs,
        "read_served",
        lambda *_: serving_df.mapInArrow(count_rows, serving_df.schema),
    )
    jobs.refresh_dashboard(spark, table, report)
    assert rows_read.value == scans * len(rows)
    for panel in (
        "kpi_summary",
        "speed_histogram",
        "hourly_counts",
        "top_vehicles",
        "latest_records",
        "map_points",
    ):
        assert values(read_layer(spark, report.table(panel))) == values(
            getattr(dashboard, panel)(serving_df)
        )


@pytest.mark.parametrize("most_tasks", [3, 100_000])
def test_export_is_sorted_across_files(spark, tmp_path, monkeypatch, most_tasks):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 5)
    monkeypatch.setattr(csv_files, "_ORDERED_TASKS", most_tasks)
    rows = [{"event_time": at(i % 7), "district_name": f'"{i}"\n'} for i in range(200)]
    export_dir = tmp_path / "export"
    jobs.export_points_csv(
        spark, stored(points(spark, *rows), tmp_path / "points"), str(export_dir)
    )
    assert len(list(export_dir.glob("*.csv"))) >= 200 / 5
    exported_df = number_in_file_order(
        read_csv(spark, str(export_dir), schemas.LABELLED_POINT)
    )
    expected_order = sorted(range(200), key=lambda i: (i % 7, i), reverse=True)
    assert values(exported_df, "row_rank", "id", "district_name") == [
        (rank, i + 1, f'"{i}"\n') for rank, i in enumerate(expected_order, start=1)
    ]
