"""Query execution tests: filter pushdown, scan and shuffle counts, broadcast limits and shared working directories."""

import re
import tempfile
from unittest.mock import Mock

import pytest

from tripstrata.operators import dashboard as panels
from tripstrata.operators.activity import vehicle_busy_time
from tripstrata.operators.zones import zone_flow_matrix
from tripstrata.plans import dashboard, fleet, spatial, steps
from tripstrata.plans.data_folder import DataFolder
from tripstrata.settings import MAX_BROADCAST_ROWS
from tripstrata.sources import workspace


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1000)


def get_pushed_filters(df) -> str:
    return " ".join(re.findall(r"PushedFilters: \[(.*?)\]", get_executed_plan(df)))


def test_dashboard_filters_are_pushed_down(spark, data_dir):
    pushed_filters = get_pushed_filters(dashboard.filter_points(spark, data_dir))
    for condition in (
        "EqualTo(vehicle_id",
        "GreaterThanOrEqual(speed",
        "LessThan(event_time",
    ):
        assert condition in pushed_filters


def test_radius_search_pushes_down_bounding_box(spark, data_dir):
    result = spatial.points_within_radius(spark, data_dir)
    assert re.search(
        r"GreaterThanOrEqual\(latitude,20\.7.*LessThanOrEqual\(longitude,106\.8",
        get_pushed_filters(result),
    )
    assert "Exchange" not in get_executed_plan(result)


def test_gold_prunes_unused_columns(spark, data_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(steps.vehicle_summary(spark, data_dir)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "vehicle_id",
        "event_time",
        "latitude",
        "longitude",
        "speed",
    ]


def test_latest_rows_query_avoids_global_sort(spark, data_dir):
    plan = get_executed_plan(dashboard.map_points(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [fleet.site_visits, fleet.speeding_episodes, fleet.rolling_speed]
)
def test_non_skewed_vehicle_tracks_are_shuffled_once(spark, data_dir, query):
    assert (
        get_executed_plan(query(spark, data_dir)).count("Exchange hashpartitioning")
        == 1
    )


def test_dashboard_cube_scans_points_once(spark, data_dir):
    cube = panels.dashboard_cube(dashboard.load_points(spark, data_dir))
    cube.collect()
    assert get_executed_plan(cube).split("== Initial Plan ==")[0].count("FileScan") == 1


@pytest.mark.parametrize("summary", [zone_flow_matrix, vehicle_busy_time])
def test_trip_summaries_scan_input_once_across_jobs(spark, data_dir, summary):
    silver = DataFolder(spark, data_dir).silver()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert summary(silver.mapInArrow(count_rows, silver.schema)).collect()
    assert rows_read.value == silver.count()


def test_batch_radius_search_limits_matches_before_shuffle(spark, data_dir):
    plan = get_executed_plan(spatial.batch_radius_search(spark, data_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_tables_over_row_limit_are_not_broadcast(spark, data_dir, configure):
    configure(MAX_BROADCAST_ROWS.key, 10)
    assert "Broadcast" not in get_executed_plan(fleet.site_visits(spark, data_dir))


def session_stub(master: str, checkpoint_dir: str | None) -> Mock:
    """Mock a SparkSession with these settings, since they cannot be changed on a running session."""
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_workspaces_are_unique_and_under_configured_directory():
    session = session_stub("yarn", "hdfs:///shared/")
    first, second = (workspace.new_workspace(session, "trial") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/tripstrata/trial-")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert workspace.get_checkpoint_dir(session_stub("local[2]", None)).startswith(
        str(tmp_path)
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="all executors share"):
            workspace.get_checkpoint_dir(session_stub(master, None))
