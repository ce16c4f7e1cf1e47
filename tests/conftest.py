"""Shared pytest fixtures."""

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pytest
from pyspark.accumulators import Accumulator, AddingAccumulatorParam
from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tests.comparison import connect_duckdb
from tripstrata.session import build_session
from tripstrata.settings import (
    MAX_BROADCAST_ROWS,
    MIN_SLICE_ROWS,
    MAX_GRAPH_EDGES_PER_TASK,
)
from tripstrata.sources.tables import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["small", "large"])
def either_scale(
    request: pytest.FixtureRequest, configure: Callable[[str, object], None]
) -> None:
    """Run a test twice: with the default settings and with the large-input strategies forced on."""
    if request.param == "large":
        configure(MIN_SLICE_ROWS.key, 1)
        configure(MAX_BROADCAST_ROWS.key, 0)
        configure(MAX_GRAPH_EDGES_PER_TASK.key, 0)


@pytest.fixture
def count_reads(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[Table], Accumulator]:
    """Return a function that starts counting the rows any job reads from a table's files, per vehicle id."""

    def track_reads(table: Table) -> Accumulator:
        read_counts = spark.sparkContext.accumulator(
            Counter(), AddingAccumulatorParam(Counter())
        )
        original_load = DataFrameReader.load

        @F.udf("boolean")
        def count_row(vehicle_id):
            read_counts.add(Counter([vehicle_id]))
            return True

        def load_and_count(reader, path, *args, **options):
            df = original_load(reader, path, *args, **options)
            return (
                df.filter(count_row("vehicle_id"))
                if options.get("basePath", path) == table.path
                else df
            )

        monkeypatch.setattr(DataFrameReader, "load", load_and_count)
        return read_counts

    return track_reads


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def database(data_dir: str):
    with connect_duckdb(data_dir) as connection:
        yield connection
