import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.rows import NAN, at, collect_column, events, make_df, collect_dicts, values
from tripstrata import schemas
from tripstrata.functions import times
from tripstrata.operators.events import encode_events, parse_events, to_bronze
from tripstrata.operators.quality import audit_topic

# Synthetic payloads, deliberately malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"garbage",
    b"null",
    b"\x1f\x8b\xff\xfe",
    b'{"vehicle_id": "\xff"}',
    b'{"vehicle_id": "a", "speed": 2.',
    b'{"vehicle_id": "a", "device": {"x": 1}',
    b'[{"vehicle_id": "a"}]',
    b'{"vehicle_id": "a"} and more',
    b'{"vehicle_id": "a"}]',
    b'{"vehicle_id": "a"},{"vehicle_id": "b"}',
    b"{'vehicle_id': 'a'}",
    b'{"vehicle_id":"a","speed":1},null]',
    b'{"vehicle_id":"a"},{"event_time":""}]',
]


def messages(spark, payloads):
    rows = ((offset, 0, at(offset), payload) for offset, payload in enumerate(payloads))
    return make_df(spark, schemas.MESSAGE, rows)


def parse_payload_fields(spark, *payloads) -> list[dict]:
    rows = collect_dicts(parse_events(messages(spark, payloads)))
    return [
        {k: "NaN" if v != v else v for k, v in row.items() if v is not None}
        for row in rows
    ]


def test_each_malformed_message_yields_one_null_row(spark):
    assert parse_payload_fields(spark, *MALFORMED_PAYLOADS) == [{}] * len(
        MALFORMED_PAYLOADS
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    cases = {
        b"{}": {},
        b'{"VEHICLE_ID": "a"}': {},
        b' {"vehicle_id": 7, "speed": 2}\n': {"vehicle_id": "7", "speed": 2.0},
        b'{"vehicle_id": " a ", "speed": "2.5"}': {"vehicle_id": " a "},
        b'{"pickup_location_id": 1.5, "dropoff_location_id": 3}': {
            "dropoff_location_id": 3
        },
        b'{"speed": NaN, "device": {"speed": 0}}': {"speed": "NaN"},
        b'{"vehicle_id": true, "speed": [1], "latitude": 1}': {"latitude": 1.0},
        b'{"vehicle_id": {"plate": "a"}}': {},
        b'{"speed":"NaN", "latitude" : "Infinity", "longitude": "-INF", "trip_time": 1}': {
            "trip_time": 1.0
        },
        b'{"vehicle_id":true,"meta":{"vehicle_id":"x"}}': {},
        b'{"meta":{"vehicle_id":true,"speed":"NaN"},"vehicle_id":"","speed":3}': {
            "vehicle_id": "",
            "speed": 3.0,
        },
        b'{"vehicle_id": "true"}': {"vehicle_id": "true"},
        b'{"vehicle_id": "\\"a\\""}': {"vehicle_id": '"a"'},
    }
    assert parse_payload_fields(spark, *cases) == list(cases.values())


def test_parses_only_iso_timestamps(spark):
    cases = {
        "2026-01-01 00:00:09": at(9),
        "2026-01-01T00:00:09.000123": at(9.000123),
        "2026-01-01T00:00:09Z": at(9),
        "2026-01-01 00:00:09+07:00": at(9, hours=-7),
        "2026-01-01 00:00:09.5-0130": at(9.5, minutes=90),
        "2026-01-01 10:30": at(minutes=630),
        "2026-01-01T10:30+01": at(minutes=570),
        "2026-01-01": at(),
        # This wall-clock time does not exist in the session time zone (DST gap).
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
    } | dict.fromkeys(
        [
            None,
            "",
            "nan",
            "NaT",
            "2026",
            "10:30:00",
            "2026-1-1",
            "2026-02-30 00:00:00",
            "01/01/2026",
            "2026-01-01\n",
        ]
    )
    df = make_df(spark, "text string", ((text,) for text in cases))
    parsed = collect_dicts(df.select(times.parse_event_time("text").alias("time")))
    assert [row["time"] for row in parsed] == list(cases.values())


def test_time_functions_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
    ]
    df = make_df(spark, "event_time timestamp", ((ts,) for ts in timestamps)).select(
        times.event_date().alias("day"),
        times.event_hour().alias("hour"),
        times.time_text("event_time").alias("text"),
        (
            times.from_utc_ntz(times.to_utc_ntz("event_time")) == F.col("event_time")
        ).alias("same"),
    )
    assert values(df) == [
        (date(1969, 12, 31), 23, "1969-12-31 23:59:59.500000", True),
        (date(2026, 3, 8), 2, "2026-03-08 02:30:00", True),
    ]


def test_filter_for_many_non_contiguous_days_is_compact_and_exact(spark):
    days = [*range(-3000, 3000, 3), 9000, 9001]
    assert len(times.covering_ranges(days)) == 24 and (
        9000,
        9001,
    ) in times.covering_ranges(days)
    noon_events = spark.range(-4000, 10_000).selectExpr(
        "id", "timestamp_seconds(id * 86400 + 43200) AS event_time"
    )
    assert collect_column(noon_events.filter(times.is_on_days(days)), "id") == days
    assert noon_events.filter(times.is_on_days([])).isEmpty()


def test_event_encoding_round_trip(spark):
    sent = events(
        spark,
        {
            "vehicle_id": 'a "b",\n\\ Chưa',
            "event_time": at(0.000001),
            "latitude": 0.1 + 0.2,
        },
        {"vehicle_id": "", "speed": NAN, "trip_miles": 5e-324},
        {
            "vehicle_id": None,
            "event_time": None,
            "pickup_location_id": None,
            "speed": float("inf"),
        },
    )
    received = to_bronze(parse_events(encode_events(sent)), clock=at(days=40))
    assert values(received) == values(
        sent.withColumn("speed", F.expr("IF(isnan(speed), NULL, speed)"))
    )
    speeds = (
        json.loads(payload, parse_constant=str)["speed"]
        for payload in collect_column(encode_events(sent), "payload")
    )
    assert set(speeds) == {30.0, None, float("inf")}


def test_ingestion_time_is_constant_within_query(spark):
    bronze = to_bronze(parse_events(messages(spark, MALFORMED_PAYLOADS).repartition(4)))
    (ingestion_time,) = set(collect_column(bronze, "ingestion_time"))
    assert ingestion_time.timestamp() == pytest.approx(
        datetime.now(UTC).timestamp(), abs=600
    )


def test_topic_audit(spark):
    rows = [
        (10, 0, at(5), b"{}"),
        (11, 0, at(6), None),
        (15, 0, at(7), None),
        (16, 0, at(7), b"x"),
        (3, 1, at(1), b"{}"),
        (4, 1, at(7), b"x"),
        (5, 1, at(8), b'{"speed": NaN, "latitude": "x"}'),
        (9, 2, at(9), b"{}"),
        (9, 3, at(9), b"{},null]"),
    ]
    assert values(audit_topic(make_df(spark, schemas.MESSAGE, rows))) == [
        (0, 4, 10, 16, 3, 3, 1),
        (1, 3, 3, 5, 0, 1, 1),
        (2, 1, 9, 9, 0, 0, 1),
        (3, 1, 9, 9, 0, 1, 0),
    ]
