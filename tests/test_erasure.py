from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import NAN, at, collect_column, events, points, stored, values
from tripstrata import schemas
from tripstrata.jobs import erasure, indexes
from tripstrata.operators.layers import vehicle_summary
from tripstrata.sources.loads import append_idempotent
from tripstrata.sources.tables import Table, append_layer, overwrite_layer, read_layer

IDS_TO_ERASE = ["V1", "XE-ĐƠ 7"]
MATCHING_IDS = ["V1", "v1", " V\t1\n", "V\u00a01\u3000", "xe-đo\u031b7"]
NON_MATCHING_IDS = [None, "", "V10", "V\u200b1", "V\x1c1", "XE-DO7"]


def read_stored_ids(root_dir) -> dict:
    """Return the vehicle ids in each data file under a directory, including hidden files."""
    files = (
        file
        for file in root_dir.rglob("*.parquet")
        if "vehicle_id" in pq.read_schema(file).names
    )
    return {
        file: pq.ParquetFile(file).read(["vehicle_id"])[0].to_pylist() for file in files
    }


def test_erases_all_matches_and_rewrites_only_affected_partitions(
    spark, tmp_path, either_scale
):
    lake = tmp_path / "a lake+%20"
    retained_rows = [{"vehicle_id": id_, "speed": NAN} for id_ in NON_MATCHING_IDS * 2]
    retained_rows += [{"event_time": at(days=1)}, {"event_time": None}]
    erased_rows = [
        {"vehicle_id": id_, "event_time": ts}
        for id_ in MATCHING_IDS
        for ts in (at(), at(days=2), None)
    ]
    df = events(spark, *retained_rows, *erased_rows)
    bronze = Table(str(lake / "bronze"))
    overwrite_layer(df, bronze, ["event_date"])
    gold = stored(vehicle_summary(df), lake / "gold")
    untouched = read_stored_ids(lake / "bronze" / "event_date=2026-01-02")
    assert values(erasure.erase_vehicles(spark, IDS_TO_ERASE, bronze, gold=gold)) == [
        ("bronze", None, 6, 1, 5),
        ("bronze", date(2026, 1, 1), 17, 12, 5),
        ("bronze", date(2026, 1, 2), 1, 1, 0),
        ("bronze", date(2026, 1, 3), 5, 0, 5),
        ("gold", None, 12, 7, 5),
    ]
    files = read_stored_ids(lake)
    assert untouched.keys() <= files.keys() and not {
        id_ for ids in files.values() for id_ in ids
    } & set(MATCHING_IDS)
    assert values(read_layer(spark, bronze, schemas.BRONZE)) == values(
        events(spark, *retained_rows)
    )
    assert set(
        collect_column(
            erasure.erase_vehicles(spark, IDS_TO_ERASE, bronze, gold=gold),
            "rows_erased",
        )
    ) == {0}
    assert read_stored_ids(lake) == files


def test_preserves_load_partitions_and_evolved_schema_columns(spark, tmp_path):
    table = Table(str(tmp_path / "silver"))
    append_idempotent(
        events(spark, {}, {"vehicle_id": "v1"}), table, "007", ["event_date"]
    )
    extra_columns = {"load_id": F.lit("007"), "repair": F.lit("swapped")}
    append_layer(events(spark, {"speed": 1.0}).withColumns(extra_columns), table)
    erasure.erase_from_table(spark, table, IDS_TO_ERASE)
    assert {file.parent.name for file in read_stored_ids(tmp_path)} == {"load_id=007"}
    remaining_df = read_layer(spark, table, schemas.REPAIRED_SILVER)
    assert values(remaining_df, "speed", "repair") == [(1.0, "swapped"), (30.0, None)]


def test_removes_erased_vehicle_from_block_index(spark, tmp_path):
    source = stored(
        points(spark, *({"vehicle_id": id_} for id_ in ["A", "V1", "V1", "Z"] * 3)),
        tmp_path / "plain",
    )
    table = Table(str(tmp_path / "blocks"))
    indexes.index_points_by_vehicle(spark, source, table, 3)
    erasure.erase_vehicles(spark, IDS_TO_ERASE, serving=table)
    key_range_expr = "first_key.vehicle_id || last_key.vehicle_id AS ends"
    index = indexes.read_index(spark, table).selectExpr("row_count", key_range_expr)
    assert values(index) == [(3, "AA"), (3, "ZZ")]
    assert collect_column(indexes.read_vehicle(spark, table, "Z").rows, "id") == [
        4,
        8,
        12,
    ]


@pytest.fixture
def blocks(spark, tmp_path) -> Table:
    """Return a serving table with one block for null ids, one for V1 and V2, and one for Z."""
    df = points(
        spark, *({"vehicle_id": id_} for id_ in [None, None, "V1", "V2", "Z", "Z"])
    )
    table = Table(str(tmp_path / "blocks"))
    indexes.index_points_by_vehicle(spark, stored(df, tmp_path / "plain"), table, 3)
    return table


def read_index_entries(spark, table: Table) -> list[tuple]:
    return values(indexes.read_index(spark, table), "first_key.vehicle_id", "row_count")


def test_unaffected_partitions_are_read_once(spark, blocks, count_reads):
    reads = count_reads(blocks)
    assert values(erasure.erase_from_table(spark, blocks, IDS_TO_ERASE)) == [
        (date(2026, 1, 1), 6, 5, 1)
    ]
    assert read_index_entries(spark, blocks) == [(None, 2), ("V2", 1), ("Z", 2)]
    assert (reads.value[None], reads.value["Z"]) == (2, 2)


def test_next_run_repairs_stale_index_left_by_failed_run(spark, blocks, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(erasure, "refresh_index", lambda *_: None)
        erasure.erase_from_table(spark, blocks, IDS_TO_ERASE)
    erasure.erase_from_table(spark, blocks, ["Z"])
    assert read_index_entries(spark, blocks) == [(None, 2), ("V2", 1)]


@pytest.mark.parametrize("meanwhile", ["append", "empty"])
def test_detects_concurrent_write_to_unaffected_partition(
    spark, tmp_path, monkeypatch, meanwhile
):
    table = Table(str(tmp_path / "bronze"))
    original_overwrite = erasure.overwrite_partitions
    overwrite_layer(
        events(spark, {}, {"vehicle_id": "V1"}, {"event_time": at(days=1)}),
        table,
        ["event_date"],
    )
    late_df = events(spark, {"vehicle_id": "V1", "event_time": at(days=1)})

    def overwrite_with_concurrent_write(*args):
        original_overwrite(*args)
        if meanwhile == "append":
            append_layer(late_df, table)
        else:
            overwrite_layer(
                late_df.drop("event_date").limit(0),
                Table(f"{table.path}/event_date=2026-01-02"),
            )

    monkeypatch.setattr(
        erasure, "overwrite_partitions", overwrite_with_concurrent_write
    )
    with pytest.raises(RuntimeError, match="exactly the rows"):
        erasure.erase_from_table(spark, table, IDS_TO_ERASE)


def test_handles_fully_erased_and_empty_tables(spark, tmp_path):
    table = stored(
        events(spark, *[{"vehicle_id": "V1", "event_time": None}] * 2),
        tmp_path / "bronze",
    )
    assert [
        values(erasure.erase_from_table(spark, table, IDS_TO_ERASE)) for _ in range(2)
    ] == [[(None, 2, 0, 2)], []]


def test_failed_rewrite_reports_staging_path_of_retained_rows(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("lost")

    table = Table(str(tmp_path / "bronze"))
    overwrite_layer(events(spark, {}, {"vehicle_id": "V1"}), table, ["event_date"])
    monkeypatch.setattr(erasure, "overwrite_partitions", raise_connection_error)
    with pytest.raises(ConnectionError) as exc_info:
        erasure.erase_from_table(spark, table, IDS_TO_ERASE)
    assert collect_column(
        spark.read.parquet(exc_info.value.__notes__[0].split()[-1].rstrip(".")),
        "vehicle_id",
    ) == ["A"]
    monkeypatch.setattr(erasure, "overwrite_partitions", lambda *_: None)
    with pytest.raises(RuntimeError, match="exactly the rows"):
        erasure.erase_from_table(spark, table, IDS_TO_ERASE)


def test_validates_all_tables_before_erasing(spark, tmp_path):
    silver, bronze = (
        stored(events(spark, {"vehicle_id": "V1"}), tmp_path / name)
        for name in ("silver", "bronze")
    )
    (tmp_path / "bronze" / "_spark_metadata").mkdir()
    for table, reason in (
        (bronze, "written by a stream"),
        (Table(str(tmp_path / "mistyped")), "no table"),
    ):
        with pytest.raises(ValueError, match=reason):
            erasure.erase_vehicles(spark, IDS_TO_ERASE, table, silver)
    assert read_layer(spark, silver).count() == 1
