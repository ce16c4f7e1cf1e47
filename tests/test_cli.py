import pytest

from tests.rows import at, collect_column, make_df, points, stored, values
from tripstrata import cli, schemas
from tripstrata.operators.events import encode_events
from tripstrata.sources.csv_files import read_csv
from tripstrata.sources.tables import Table, read_layer

DRIVER = "driver=org.apache.derby.iapi.jdbc.AutoloadedDriver"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands @ to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)
    return lambda command: cli.main(command.replace("@", str(tmp_path)).split())


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--format" in capsys.readouterr().out


def test_export_applies_filter_options(spark, run, tmp_path):
    stored(
        points(
            spark, {}, {"speed": 9.0}, {"vehicle_id": "B"}, {"event_time": at(days=1)}
        ),
        tmp_path / "points",
    )
    run(
        "export-points-csv --source @/points --csv-folder @/export"
        " --vehicle-id A --speed-min 10 --date-from 2026-01-01 --date-to 2026-01-01"
    )
    assert collect_column(
        read_csv(spark, str(tmp_path / "export"), schemas.LABELLED_POINT), "id"
    ) == [1]


def test_catalog_queries_run_by_name(spark, run, tmp_path, data_dir):
    run(f"query --name top_vehicles --data-dir {data_dir} --target @/top")
    assert collect_column(
        read_layer(spark, Table(str(tmp_path / "top"))), "row_rank"
    ) == list(range(1, 11))
    with pytest.raises(SystemExit, match="top_vehicles"):
        run(f"query --name unknown --data-dir {data_dir}")


def test_radius_search_writes_results_up_to_limit(spark, run, tmp_path):
    stored(points(spark, *[{}] * 600), tmp_path / "points")
    run(
        "radius-search --source @/points --latitude 21 --longitude 106.6 --limit 500 --target @/hits"
    )
    assert read_layer(spark, Table(str(tmp_path / "hits"))).count() == 500


def test_accepts_id_list_and_bounding_box_options(spark, run, tmp_path):
    stored(
        points(spark, {}, {"vehicle_id": "B"}, {"vehicle_id": "C"}, {"latitude": -5.0}),
        tmp_path / "points",
    )
    run("erase-vehicles --vehicle-ids b c --serving @/points")
    run(
        "area-search --source @/points --south -1 --north 30 --west 100 --east -170 --target @/found"
    )
    assert collect_column(read_layer(spark, Table(str(tmp_path / "found"))), "id") == [
        1
    ]


def test_reports_from_public_trip_file_and_archive(spark, run, tmp_path, capsys):
    """Public files use TIMESTAMP_NTZ and mixed-case location columns. Both trips fall in New York's DST gap."""
    trips = spark.range(2).selectExpr(
        "id AS row_no",
        "timestamp_ntz '2026-03-08 02:00:00' + make_interval(0, 0, 0, 0, 0, int(id) * 10) AS pickup_datetime",
        "id + 1 AS PULocationID",
        "2L AS DOLocationID",
        "300 AS trip_time",
        "0D AS latitude",
        "double(id) AS longitude",
    )
    stored(trips, tmp_path / "trips")
    stored(
        make_df(
            spark,
            schemas.MESSAGE,
            [(0, 0, at(), b"{}"), (1, 0, at(days=1), b'{"tip": 1}')],
        ),
        tmp_path / "topic",
    )
    run("plan-duties --trip-file @/trips --target @/duties")
    run("plan-empty-moves --trip-file @/trips --target @/moves")
    run("report-schema-drift --archive @/topic --target @/drift")
    assert values(read_layer(spark, Table(str(tmp_path / "duties")))) == [
        (0, 0, 1, 1),
        (1, 0, 2, 1),
    ]
    stdout = capsys.readouterr().out
    assert (
        "2026-03-08|111319.49" in stdout and "tip" in stdout and "absent" not in stdout
    )
