"""Test that streaming jobs produce the same tables regardless of late data or replayed micro-batches."""

import os
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    NAN,
    at,
    collect_column,
    events,
    make_df,
    collect_dicts,
    stored,
    values,
)
from tripstrata import schemas
from tripstrata.jobs import totals
from tripstrata.settings import MAX_FILES_PER_BATCH
from tripstrata.sources.loads import append_idempotent
from tripstrata.sources.tables import Table, append_layer, read_layer
from tripstrata.sources.topics import ArchivedTopic, FolderTopic, KafkaTopic
from tripstrata.streaming import feeds, ingest, summaries
from tripstrata.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    split_by_arrival_time,
    replay,
)

VALID_PAYLOAD = b'{"vehicle_id": "A", "event_time": "2026-01-01 00:00:00", "latitude": 21, "longitude": 106}'


def copy_checkpoint_without_last_commit(checkpoint: Path, destination: Path) -> Path:
    """Copy a checkpoint as it was just before its last micro-batch was committed."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    excluded = {str(last_batch_id), f".{last_batch_id}.crc"}
    return shutil.copytree(
        checkpoint,
        destination,
        ignore=lambda path, _: excluded if path.endswith("commits") else (),
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on each input batch in turn, replaying every batch to simulate crash recovery."""

    def run_with_replay(
        job, *batches, source=lambda table: table, inputs=(), aux_tables=()
    ) -> Table:
        input_table = Table(str(tmp_path / "inbox"))
        target = Table(str(tmp_path / "result"))
        tables = (
            source(input_table),
            *inputs,
            target,
            *(Table(str(tmp_path / name)) for name in aux_tables),
        )
        checkpoint = tmp_path / "progress"
        for batch_id, batch_df in enumerate(batches):
            append_layer(batch_df, input_table)
            job(
                spark, *tables, str(checkpoint), AVAILABLE_NOW_TRIGGER
            ).awaitTermination()
            checkpoint = copy_checkpoint_without_last_commit(
                checkpoint, tmp_path / f"progress-{batch_id}"
            )
            replay_query = job(spark, *tables, str(checkpoint), AVAILABLE_NOW_TRIGGER)
            replay_query.awaitTermination()
            assert replay_query.recentProgress[0].batchId == batch_id
        return target

    return run_with_replay


def messages(spark, first_offset, *payloads):
    return make_df(
        spark,
        schemas.MESSAGE,
        ((n, 0, at(), p) for n, p in enumerate(payloads, first_offset)),
    )


def test_bronze_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    bronze = Table(str(tmp_path / "bronze"))

    def ingest_and_collect():
        ingest.ingest_bronze(
            spark, topic, bronze, str(tmp_path / "progress"), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        return values(
            read_layer(spark, bronze), "ingestion_time", "vehicle_id", "event_time"
        )

    topic.publish(messages(spark, 0, VALID_PAYLOAD, b"\xff broken"))
    initial_rows = ingest_and_collect()
    assert [row[1:] for row in initial_rows] == [(None, None), ("A", at())]
    assert ingest_and_collect() == initial_rows
    topic.publish(
        messages(spark, 2, VALID_PAYLOAD, VALID_PAYLOAD.replace(b"2026", b"1999"))
    )
    with pytest.raises(RuntimeError, match="4 messages"):
        ingest.check_bronze(spark, topic, bronze)
    all_rows = ingest_and_collect()
    assert all_rows[:2] == initial_rows and len({row[0] for row in all_rows}) == 2
    assert ingest.check_bronze(spark, topic, bronze) == 4
    with pytest.raises(ValueError, match="written by a stream"):
        append_layer(events(spark, {}), bronze)


@pytest.mark.parametrize("kind", ["folder", "table"])
def test_file_a_month_older_than_latest_is_ingested_exactly_once(spark, tmp_path, kind):
    topic_dir = tmp_path / "topic"
    bronze = Table(str(tmp_path / "bronze"))
    topic = (
        FolderTopic(str(topic_dir))
        if kind == "folder"
        else ArchivedTopic(Table(str(topic_dir)))
    )

    def publish_backdated(offset: int, days_old: int) -> None:
        existing_files = set(topic_dir.glob("part-*"))
        messages_df = messages(spark, offset, VALID_PAYLOAD)
        (
            topic.publish(messages_df)
            if kind == "folder"
            else append_layer(messages_df, topic.table)
        )
        for file in set(topic_dir.glob("part-*")) - existing_files:
            os.utime(file, (file.stat().st_mtime - days_old * 86_400,) * 2)

    for step in (
        lambda: publish_backdated(0, 0),
        lambda: publish_backdated(1, 30),
        lambda: None,
    ):
        step()
        ingest.ingest_bronze(
            spark, topic, bronze, str(tmp_path / "progress"), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert read_layer(spark, bronze).count() == 2


def test_bronze_can_run_continuously(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    bronze = Table(str(tmp_path / "bronze"))
    topic.publish(messages(spark, 0, VALID_PAYLOAD))
    query = ingest.ingest_bronze(spark, topic, bronze, str(tmp_path / "progress"))
    try:
        query.processAllAvailable()
        topic.publish(messages(spark, 1, VALID_PAYLOAD))
        query.processAllAvailable()
        assert query.isActive and read_layer(spark, bronze).count() == 2
    finally:
        query.stop()


def test_stream_can_read_sink_of_upstream_stream(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    bronze = Table(str(tmp_path / "bronze"))
    gold = Table(str(tmp_path / "gold"))
    for trip_count in (1, 2):
        topic.publish(messages(spark, 0, VALID_PAYLOAD, b"broken"))
        ingest.ingest_bronze(
            spark, topic, bronze, str(tmp_path / "first"), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        summaries.stream_gold(
            spark, bronze, gold, str(tmp_path / "second"), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        assert values(totals.GOLD.read(spark, gold), "vehicle_id", "trip_count") == [
            ("A", trip_count)
        ]


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path, configure):
    configure(MAX_FILES_PER_BATCH.key, 1)
    bronze = Table(str(tmp_path / "bronze"))
    target = Table(str(tmp_path / "shifts"))
    for hour in (0, 4, 2):
        append_layer(events(spark, {"event_time": at(hours=hour)}), bronze)
    query = summaries.stream_vehicle_shifts(
        spark, bronze, target, str(tmp_path / "progress"), AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    shifts_df = totals.SHIFTS.read(spark, target)
    assert values(shifts_df, "shift_start", "shift_end", "trip_count") == [
        (at(), at(hours=4), 3)
    ]


def test_missing_kafka_connector_raises(spark):
    with pytest.raises(Exception, match="kafka"):
        KafkaTopic("broker.invalid:9092", "events").stream(spark)


def test_messages_are_routed_to_silver_or_quarantine(spark, run, tmp_path):
    batches = messages(spark, 0, VALID_PAYLOAD, b"\xff", None), messages(
        spark, 3, VALID_PAYLOAD, VALID_PAYLOAD.replace(b"21", b"91")
    )
    silver = run(
        ingest.stream_silver, *batches, source=ArchivedTopic, aux_tables=["quarantine"]
    )
    assert (
        values(read_layer(spark, silver), "vehicle_id", "event_time")
        == [("A", at())] * 2
    )
    all_rules = "vehicle_id,event_time,latitude,longitude"
    quarantine_df = read_layer(spark, Table(str(tmp_path / "quarantine")))
    assert values(quarantine_df, "topic_offset", "payload", "failed_rules") == [
        (1, b"\xff", all_rules),
        (2, None, all_rules),
        (4, VALID_PAYLOAD.replace(b"21", b"91"), "latitude"),
    ]


def test_gold(spark, run):
    gold = run(
        summaries.stream_gold,
        events(
            spark,
            {"event_time": at(9), "speed": 10.0},
            {"vehicle_id": "B", "speed": None},
        ),
        events(spark, {"latitude": None}),
        events(
            spark, {"speed": 20.0}, {"speed": None}, {"vehicle_id": "C", "speed": NAN}
        ),
    )
    assert values(
        totals.GOLD.read(spark, gold), *schemas.GOLD.names, "last_event_time"
    ) == [
        ("A", 15.0, 3, at(9)),
        ("B", None, 1, at()),
        ("C", "NaN", 1, at()),
    ]


def test_serving_ids_increase_monotonically_within_one_run(spark, tmp_path):
    bronze = Table(str(tmp_path / "bronze"))
    target = Table(str(tmp_path / "points"))
    append_layer(events(spark, {"speed": 1.0}, {"speed": 1.0}), bronze)
    query = feeds.stream_serve_points(spark, bronze, target, str(tmp_path / "progress"))
    try:
        for overrides in ({"latitude": None}, {"speed": 2.0}):
            query.processAllAvailable()
            append_layer(events(spark, overrides), bronze)
        query.processAllAvailable()
    finally:
        query.stop()
    speed_by_id = dict(values(read_layer(spark, target), "id", "speed"))
    assert list(speed_by_id.values()) == [1.0, 1.0, 2.0]


def test_stream_rejects_target_not_partitioned_by_load_id(spark, tmp_path):
    plain_table = stored(events(spark, {}), tmp_path / "points")
    with pytest.raises(ValueError, match="partitioned by load_id"):
        feeds.stream_serve_points(
            spark, plain_table, plain_table, str(tmp_path / "progress")
        )


def test_duplicates_are_dropped_after_restart(spark, run, either_scale):
    initial = [{}, {"speed": None}, {"speed": NAN}, {"event_time": at(days=-900)}]
    corrected = [{"trip_miles": 2.0}, {"vehicle_id": "a"}]
    redelivered = [overrides | {"ingestion_time": at(days=99)} for overrides in initial]
    target = run(
        feeds.stream_deduplicate,
        events(spark, *initial, *initial),
        events(spark, *redelivered, *corrected),
        events(spark),
    )
    assert values(read_layer(spark, target), *schemas.EVENT_COLUMNS) == values(
        events(spark, *initial, *corrected), *schemas.EVENT_COLUMNS
    )


def test_stream_resumes_on_compacted_table(spark, run, tmp_path):
    target = run(
        feeds.stream_deduplicate, events(spark, {}), events(spark, {"speed": 1.0})
    )
    compacted_dir = tmp_path / "copy"
    feeds.compact_loads(spark, target, Table(str(compacted_dir)))
    assert len(list(compacted_dir.rglob("*.parquet"))) == 1
    input_table = Table(str(tmp_path / "inbox"))
    append_layer(events(spark, {}, {"speed": 2.0}), input_table)
    query = feeds.stream_deduplicate(
        spark,
        input_table,
        Table(str(compacted_dir)),
        str(tmp_path / "progress-1"),
        AVAILABLE_NOW_TRIGGER,
    )
    query.awaitTermination()
    assert collect_column(read_layer(spark, Table(str(compacted_dir))), "speed") == [
        1.0,
        2.0,
        30.0,
    ]


def test_late_batch_pushes_down_event_time_filter(spark, run):
    target = run(
        feeds.stream_deduplicate,
        events(spark, *({"event_time": at(hours=hour)} for hour in range(24))),
    )
    late_df = events(
        spark, {"event_time": at(hours=5)}, {"event_time": at(1, hours=5)}
    ).drop("ingestion_time")
    new_rows_df = feeds.filter_new_rows(late_df, target, "late")
    assert collect_column(new_rows_df, "event_time") == [at(1, hours=5)]
    plan = spark._jvm.PythonSQLUtils.explainString(
        new_rows_df._jdf.queryExecution(), "formatted"
    )
    assert "GreaterThanOrEqual(event_time," in plan and "LessThan(event_time," in plan


def test_batch_is_scanned_once_when_target_is_empty(spark, tmp_path, count_reads):
    input_table = stored(events(spark, {}), tmp_path / "inbox")
    read_counts = count_reads(input_table)
    new_rows_df = feeds.filter_new_rows(
        read_layer(spark, input_table), Table(str(tmp_path / "result")), "first"
    )
    assert len(collect_dicts(new_rows_df)) == read_counts.value["A"] == 1


def test_only_rows_matching_existing_date_partitions_are_joined(
    spark, tmp_path, monkeypatch, either_scale
):
    target = Table(str(tmp_path / "result"))
    join_spy = Mock(wraps=feeds.join_null_safe)
    append_idempotent(events(spark, {}), target, "first", ["event_date"])
    monkeypatch.setattr(feeds, "join_null_safe", join_spy)
    batch_df = events(spark, {}, {"event_time": at(1)}, {"event_time": at(days=1)})
    assert collect_column(
        feeds.filter_new_rows(batch_df, target, "second"), "event_time"
    ) == [at(1), at(days=1)]
    assert collect_column(join_spy.call_args.args[0], "event_time") == [at(), at(1)]


def test_deduplicates_batch_spanning_existing_and_new_dates(
    spark, tmp_path, either_scale
):
    initial = [
        {"speed": None},
        {"speed": NAN},
        {"vehicle_id": "", "pickup_location_id": None},
    ]
    new_rows = [
        overrides | {"event_time": ts}
        for overrides in initial
        for ts in (at(-1e-6), at(1), at(days=1))
    ]
    invalid = [{"vehicle_id": None}, {"event_time": None}]
    input_table = Table(str(tmp_path / "inbox"))
    target = Table(str(tmp_path / "result"))
    replay(
        (
            events(spark, *rows)
            for rows in (invalid, initial * 2, initial + new_rows * 2 + invalid)
        ),
        input_table,
        lambda: feeds.stream_deduplicate(
            spark,
            input_table,
            target,
            str(tmp_path / "progress"),
            AVAILABLE_NOW_TRIGGER,
        ),
    )
    assert values(read_layer(spark, target), *schemas.EVENT_COLUMNS) == values(
        events(spark, *initial, *new_rows), *schemas.EVENT_COLUMNS
    )


def test_site_alerts(spark, run, tmp_path, either_scale):
    sites_df = make_df(
        spark,
        schemas.SITE,
        [(1, 21.0, 106.6, 0.0), (2, 21.001, 106.6, 500.0), (3, 0.0, 0.0, 9.0)],
    )
    target = run(
        feeds.stream_site_alerts,
        events(spark, {"speed": 50.0}, {"speed": NAN}, {"speed": 51.0}),
        events(spark, *[{"speed": 52.0, "latitude": 21.002}] * 2),
        inputs=[stored(sites_df, tmp_path / "sites")],
    )
    assert values(read_layer(spark, target), "site_id", "speed") == [
        (1, 51.0),
        (2, 51.0),
        (2, 52.0),
        (2, 52.0),
    ]


def test_latest_positions_ignore_late_and_future_events(spark, run):
    target = run(
        summaries.stream_latest_positions,
        events(
            spark,
            {"event_time": at(9), "speed": None},
            {"vehicle_id": "B", "speed": NAN},
        ),
        events(
            spark, {"latitude": 1.0}, {"event_time": at(days=999)}, {"vehicle_id": "B"}
        ),
    )
    assert values(
        totals.POSITIONS.read(spark, target),
        "vehicle_id",
        "event_time",
        "latitude",
        "speed",
    ) == [
        ("A", at(9), 21.0, None),
        ("B", at(), 21.0, "NaN"),
    ]


def test_window_kpis(spark, run):
    lateness_cutoff = at(minutes=135)
    after_cutoff = at(0.000001, minutes=135)
    target = run(
        summaries.stream_window_kpis,
        events(
            spark,
            {"ingestion_time": at(1), "speed": 10.0},
            {"vehicle_id": "B", "ingestion_time": after_cutoff},
        ),
        events(
            spark,
            {"ingestion_time": lateness_cutoff, "speed": 20.0},
            {
                "vehicle_id": "B",
                "event_time": at(899),
                "ingestion_time": lateness_cutoff,
                "speed": NAN,
            },
            {"event_time": at(900)},
        ),
        aux_tables=["sightings"],
    )
    assert values(
        totals.WINDOW_KPIS.read(spark, target), *schemas.WINDOW_KPIS.names[:5]
    ) == [
        (at(), 3, 2, 15.0, 1),
        (at(900), 0, 0, None, 1),
    ]


def test_zone_demand_sliding_windows_span_midnight(spark, run):
    target = run(
        summaries.stream_zone_demand,
        events(spark, {"event_time": at(900)}, {"pickup_location_id": -1}),
        events(spark, {"base_passenger_fare": NAN}),
    )
    assert values(
        totals.ZONE_DEMAND.read(spark, target),
        "window_start",
        "trip_count",
        "total_fare",
    ) == [
        (at(-2700), 1, 0.0),
        (at(-1800), 2, 5.0),
        (at(-900), 2, 5.0),
        (at(), 2, 5.0),
        (at(900), 1, 5.0),
    ]


def test_late_events_merge_shifts_across_days(spark, run, tmp_path):
    def make_events_at_hours(*hours):
        return events(spark, *({"event_time": at(hours=hour)} for hour in hours))

    target = run(
        summaries.stream_vehicle_shifts,
        make_events_at_hours(*range(20, 95, 2), 98, 200, -900),
        make_events_at_hours(96, 202.001, 18),
    )
    shifts_df = totals.SHIFTS.read(spark, target)
    assert values(
        shifts_df, "shift_start", "shift_end", "trip_count", "total_miles"
    ) == [
        (at(hours=-900), at(hours=-900), 1, 1.0),
        (at(hours=18), at(hours=98), 41, 41.0),
        (at(hours=200), at(hours=200), 1, 1.0),
        (at(hours=202.001), at(hours=202.001), 1, 1.0),
    ]
    assert not any(entry.is_dir() for entry in (tmp_path / "result").glob("[_.]*"))


def test_batch_writes_only_its_own_partial_shifts(spark, run):
    history_df = events(spark, *({"vehicle_id": f"V{index}"} for index in range(50)))
    target = run(
        summaries.stream_vehicle_shifts,
        history_df,
        events(spark, {"vehicle_id": "V1", "event_time": at(60)}),
    )
    assert collect_column(
        read_layer(spark, target).groupBy("load_id").count(), "count"
    ) == [1, 50]


@pytest.mark.parametrize(
    ("job", "read", "rows"),
    [
        (feeds.stream_deduplicate, read_layer, 2),
        (summaries.stream_zone_demand, totals.ZONE_DEMAND.read, 8),
        (summaries.stream_vehicle_shifts, totals.SHIFTS.read, 2),
    ],
)
def test_stream_handles_timestamps_before_year_one(spark, run, job, read, rows):
    pre_year_one_df = events(spark, {}).withColumn(
        "event_time", F.lit("0001-01-01T00:00:00+07:00").cast("timestamp")
    )
    assert (
        read(
            spark, run(job, pre_year_one_df, pre_year_one_df.union(events(spark, {})))
        ).count()
        == rows
    )


def test_split_by_arrival_time_preserves_all_rows(spark):
    events_df = events(
        spark, *({"ingestion_time": at(second)} for second in (0, 0, 1, 5, 9))
    )
    batches = split_by_arrival_time(events_df, "ingestion_time", 3)
    assert [collect_column(batch_df, "ingestion_time") for batch_df in batches] == [
        [at(), at(), at(1)],
        [at(5)],
        [at(9)],
    ]
    assert [
        collect_dicts(batch_df)
        for batch_df in split_by_arrival_time(events_df.limit(0), "ingestion_time", 3)
    ] == [[]]
