from datetime import date

import duckdb
import pytest

from tests.rows import NAN, at, events, stored, values
from tripstrata.jobs import history as jobs
from tripstrata.sources.tables import Table, read_layer

LOADS = [
    ("A", 1, None),
    ("A", 2, 10.0),
    ("A", 2, 20.0),
    ("A", 3, 60.0),
    ("A", 5, NAN),
    ("a", 1, 1.0),
    ("B", 3, 2.0),
]
VERSIONS = [
    ("A", 1, 2, None, 1),
    ("A", 2, 3, 15.0, 3),
    ("A", 3, 5, 30.0, 4),
    ("A", 5, None, "NaN", 5),
    ("B", 3, None, 2.0, 1),
    ("a", 1, None, 1.0, 1),
]


def day(day_of_month: int | None) -> date | None:
    return day_of_month and date(2026, 1, day_of_month)


@pytest.fixture
def extend(spark, tmp_path):
    """Provide a function that loads a date range into the history and returns all versions, dated by day of month."""
    rows = (
        {"vehicle_id": vehicle_id, "ingestion_time": at(days=n - 1), "speed": speed}
        for vehicle_id, n, speed in LOADS
    )
    bronze = stored(
        events(spark, *rows, {"latitude": None, "ingestion_time": at(days=3)}),
        tmp_path / "bronze",
    )

    def load_period(start_day: int | None, end_day: int | None) -> list[tuple]:
        jobs.extend_gold_history(
            spark,
            bronze,
            history := Table(str(tmp_path / "history")),
            day(start_day),
            day(end_day),
        )
        columns = (
            "vehicle_id",
            "day(valid_from) AS opened",
            "day(valid_to) AS closed",
            "avg_speed",
            "trip_count",
        )
        return values(read_layer(spark, history).selectExpr(*columns))

    return load_period


def test_incremental_load_closes_versions_without_rewriting_older_partitions(
    spark, extend, tmp_path
):
    extend(None, 3)
    closed_files = set((tmp_path / "history" / "closed_on=2026-01-02").iterdir())
    assert extend(3, None) == VERSIONS and all(file.exists() for file in closed_files)
    current = duckdb.sql(
        f"SELECT vehicle_id, trip_count FROM '{tmp_path}/history/*/*.parquet' WHERE valid_to IS NULL"
    )
    assert sorted(current.fetchall()) == [("A", 5), ("B", 1), ("a", 1)]
    history = Table(str(tmp_path / "history"))
    assert values(jobs.gold_as_of(spark, history, day(2))) == [
        ("A", 15.0, 3),
        ("a", 1.0, 1),
    ]
    assert values(jobs.gold_as_of(spark, history, day(4))) == [
        ("A", 30.0, 4),
        ("B", 2.0, 1),
        ("a", 1.0, 1),
    ]


def test_loads_are_order_independent_and_idempotent(extend):
    for period in ((3, None), (None, 2)):
        extend(*period)
    assert extend(2, 3) == extend(2, 4) == VERSIONS


def test_rerun_recovers_from_failure_between_closing_and_opening_versions(
    extend, monkeypatch
):
    extend(None, 3)
    original_overwrite = jobs.overwrite_partitions

    def overwrite_then_fail(*args):
        original_overwrite(*args)
        raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(jobs, "overwrite_partitions", overwrite_then_fail)
        extend(3, None)
    assert extend(3, None) == VERSIONS
