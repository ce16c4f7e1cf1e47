import csv
import json
import math

import pytest

from tests.rows import NAN, at, collect_column, make_df, stored, values
from tripstrata import schemas
from tripstrata.jobs import trips as jobs
from tripstrata.jobs.chain import reconcile_gold_with_serving, run_chain
from tripstrata.operators import trips
from tripstrata.settings import MAX_BROADCAST_ROWS
from tripstrata.sources.csv_files import TRIP_HEADER, read_csv, split_trip_lines
from tripstrata.sources.tables import Lake, Table, read_layer
from tripstrata.sources.topics import FolderTopic

EDGE_CASE_TEXTS = [
    " a ",
    "a,b",
    '"',
    'a\\"b',
    "\\",
    "a\r\nb",
    "\r",
    "\n",
    "#x",
    '"\0',
    "null",
    "NaN",
    "é" * 9000,
]


def trip_records(spark, *overrides):
    defaults = {
        "hvfhs_license_num": "A",
        "pickup_datetime": at(),
        "latitude": 21.0,
        "longitude": 106.6,
    }
    rows = (
        {"row_no": row_no} | defaults | override
        for row_no, override in enumerate(overrides)
    )
    return make_df(spark, schemas.TRIP_RECORD, rows)


def read_csv_rows(directory) -> list[dict]:
    rows = []
    for part in sorted(directory.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_conversion_preserves_all_values(spark, tmp_path):
    text_rows = [
        {"hvfhs_license_num": text, "dispatch_note": text} for text in EDGE_CASE_TEXTS
    ]
    numeric_rows = [
        {"speed": v, "pickup_datetime": at(1.000001)}
        for v in (0.1 + 0.2, 5e-324, -math.inf)
    ]
    source_df = trip_records(
        spark, *text_rows, *numeric_rows, {"pickup_datetime": None}
    )
    trip_file = stored(source_df, tmp_path / "trips")
    for _ in range(2):
        jobs.convert_trips(spark, trip_file, str(tmp_path / "csv"))
    assert values(
        read_csv(spark, str(tmp_path / "csv"), schemas.TRIP_RECORD)
    ) == values(source_df)
    notes = {row["dispatch_note"] for row in read_csv_rows(tmp_path / "csv")}
    assert notes == {*EDGE_CASE_TEXTS, ""}


def test_nan_and_empty_strings_become_empty_csv_fields(spark, tmp_path):
    source_df = trip_records(spark, {"hvfhs_license_num": "", "speed": NAN})
    jobs.convert_trips(
        spark, stored(source_df, tmp_path / "trips"), str(tmp_path / "csv")
    )
    round_trip_df = read_csv(spark, str(tmp_path / "csv"), schemas.TRIP_RECORD)
    assert values(round_trip_df, "hvfhs_license_num", "speed") == [(None, None)]
    inferred_df = read_csv(spark, str(tmp_path / "csv"), infer_types=True)
    assert dict(inferred_df.dtypes)["latitude"] == "double"


def test_conversion_does_not_overwrite_source(spark, tmp_path):
    trip_file = stored(trip_records(spark, {}), tmp_path / "trips")
    with pytest.raises(ValueError, match="separate"):
        jobs.convert_trips(spark, trip_file, str(tmp_path))
    assert read_layer(spark, trip_file).count() == 1


def test_head_trips_returns_first_rows_by_row_number(spark, tmp_path):
    row_numbers = [10**12, -5, 900, 7, 8, 10**6, 901, 10**9]
    source_df = trip_records(
        spark, *({"row_no": row_no} for row_no in row_numbers)
    ).repartition(3)
    trip_file = stored(source_df, tmp_path / "trips")
    for count in (4, 20):
        jobs.head_trips(spark, trip_file, str(tmp_path / "csv"), count)
        assert [
            int(row["row_no"]) for row in read_csv_rows(tmp_path / "csv")
        ] == sorted(row_numbers)[:count]


def test_head_trips_uses_file_order_without_row_numbers(spark, tmp_path):
    trip_file = stored(
        make_df(spark, "n int", [(3,), (1,), (2,)]).coalesce(1), tmp_path / "trips"
    )
    jobs.head_trips(spark, trip_file, str(tmp_path / "csv"), 2)
    assert read_csv_rows(tmp_path / "csv") == [{"n": "3"}, {"n": "1"}]


def test_parses_csv_lines_into_events_with_defaults(spark):
    lines = [
        None,
        " \t",
        "hvfhs_license_num,pickup_datetime",
        '" a,""b"" ",soon,132.0, 7 , 1.5 ,60,-2,21.5,106.5,30,note,surplus',
        "B,,NA,1e12,NaN,5d,n/a,null,NaN,",
        "C",
    ]
    lines_df = make_df(spark, "csv_line string", ((line,) for line in lines))
    assert values(
        trips.fill_trip_defaults(trips.normalize_trips(split_trip_lines(lines_df)))
    ) == [
        (' a,"b" ', "soon", 132, 7, 1.5, 60.0, -2.0, 21.5, 106.5, 30.0),
        ("B", None, -1, -1, 0.0, 0.0, 0.0, None, None, None),
        ("C", None, -1, -1, 0.0, 0.0, 0.0, None, None, None),
    ]


def test_only_telemetry_columns_are_optional(spark):
    source_df = trip_records(spark, {"hvfhs_license_num": None})
    normalized_df = trips.normalize_trips(
        source_df.drop("latitude", "longitude", "speed"), missing_id="nan"
    )
    assert values(normalized_df, "vehicle_id", "latitude") == [("nan", None)]
    with pytest.raises(ValueError, match="trip_miles"):
        trips.normalize_trips(source_df.drop("trip_miles"))


def test_publishing_appends_one_json_object_per_trip(spark, tmp_path):
    (tmp_path / "day.csv").write_text(
        "base_passenger_fare,hvfhs_license_num,pickup_datetime,PULocationID,DOLocationID,trip_miles,trip_time\n"
        "9.5,A,2026-01-01 00:00:09,3,,1.5,60\n"
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    assert [
        jobs.publish_trips(spark, str(tmp_path / "day.csv"), topic) for _ in range(2)
    ] == [1, 1]
    messages = [
        json.loads(payload) for payload in collect_column(topic.read(spark), "payload")
    ]
    expected = ("A", "2026-01-01 00:00:09", 3, -1, 1.5, 60.0, 9.5, None, None, None)
    assert messages == [dict(zip(schemas.EVENT_COLUMNS, expected))] * 2


def test_unclosed_quote_corrupts_only_one_record(spark, tmp_path):
    lines = [",".join(TRIP_HEADER), *(f"V{i},2026-01-01,1,2" for i in range(100))]
    lines[2] = '"' + lines[2]
    (tmp_path / "day.csv").write_text("\n".join(lines))
    topic = FolderTopic(str(tmp_path / "topic"))
    assert jobs.publish_trips(spark, str(tmp_path / "day.csv"), topic) == 100
    assert (
        sum(
            json.loads(payload)["dropoff_location_id"] == 2
            for payload in collect_column(topic.read(spark), "payload")
        )
        == 99
    )


def test_publishing_logs_unclosed_quotes_and_rejects_mismatched_headers(
    spark, tmp_path, caplog
):
    topic = FolderTopic(str(tmp_path / "topic"))
    converted_dir = tmp_path / "converted"
    mixed_dir = tmp_path / "mixed"
    jobs.convert_trips(
        spark, stored(trip_records(spark, {}), tmp_path / "trips"), str(converted_dir)
    )
    (converted_dir / "more.csv").write_text(
        ",".join(schemas.TRIP_RECORD.names) + '\n1,"A\n2,B\n'
    )
    assert (
        jobs.publish_trips(spark, str(converted_dir), topic) == 3
        and "more.csv, line 2" in caplog.text
    )
    mixed_dir.mkdir()
    for name, header in (("a.csv", TRIP_HEADER), ("b.csv", TRIP_HEADER[::-1])):
        (mixed_dir / name).write_text(",".join(header) + "\nA\n")
    with pytest.raises(Exception, match="another header"):
        jobs.publish_trips(spark, str(mixed_dir), topic)


def test_publishing_converted_files_preserves_all_values(spark, tmp_path):
    source_df = trip_records(
        spark,
        *(
            {"hvfhs_license_num": text, "dispatch_note": text}
            for text in EDGE_CASE_TEXTS
        ),
    )
    jobs.convert_trips(
        spark, stored(source_df, tmp_path / "trips"), str(tmp_path / "csv")
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    jobs.publish_trips(spark, f"{tmp_path}/csv/*.csv", topic)
    published_ids = [
        json.loads(payload)["vehicle_id"]
        for payload in collect_column(topic.read(spark), "payload")
    ]
    assert sorted(published_ids) == sorted(EDGE_CASE_TEXTS)


def test_backfill_appends_with_defaults(spark, tmp_path):
    source_df = trip_records(
        spark, {"trip_miles": NAN, "speed": NAN, "pickup_datetime": None}
    )
    bronze = Table(str(tmp_path / "bronze"))
    for _ in range(2):
        jobs.backfill_bronze(spark, stored(source_df, tmp_path / "trips"), bronze)
    bronze_df = read_layer(spark, bronze)
    assert bronze_df.columns == schemas.BRONZE.names
    expected = ("A", None, -1, -1, 0.0, 0.0, 0.0, 21.0, 106.6, "NaN", None)
    assert values(bronze_df.drop("ingestion_time")) == [expected] * 2


def test_profile_columns(spark):
    df = make_df(
        spark,
        "text string, x double",
        [("a", 0.0), ("A", -0.0), ("", NAN), (None, None)],
    )
    assert values(trips.profile_columns(df)) == [
        ("text", 1, 4, 1, 3),
        ("x", 2, 4, 2, 1),
    ]
    assert values(trips.profile_columns(df.limit(0))) == [
        ("text", 1, 0, 0, 0),
        ("x", 2, 0, 0, 0),
    ]


def test_pipeline_loads_edge_case_trips_into_gold_and_serving_tables(spark, tmp_path):
    valid_rows = [
        {"hvfhs_license_num": text, "pickup_datetime": at(0.000001)}
        for text in EDGE_CASE_TEXTS
    ]
    speed_rows = [{"speed": 10.0}, {"speed": NAN}, {"speed": 20.0}]
    invalid_rows = [
        {"hvfhs_license_num": ""},
        {"pickup_datetime": None},
        {"latitude": NAN},
    ]
    lake = Lake(str(tmp_path / "lake"))
    run_chain(
        spark,
        stored(
            trip_records(spark, *valid_rows, *speed_rows, *invalid_rows),
            tmp_path / "trips",
        ),
        lake,
    )
    expected = [(text, None, 1, 1, at(0.000001)) for text in EDGE_CASE_TEXTS] + [
        ("A", 15.0, 3, 3, at())
    ]
    assert values(reconcile_gold_with_serving(spark, lake)) == sorted(
        expected, key=lambda row: row[0]
    )


@pytest.mark.parametrize("number", ["row_no", "n"])
def test_head_trips_writes_large_extract_in_order_across_partitions(
    spark, tmp_path, configure, number
):
    configure(MAX_BROADCAST_ROWS.key, 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trip_file = stored(
        spark.range(0, 4000, 1, 4).selectExpr(f"id AS {number}", "-id AS row_rank"),
        tmp_path / "trips",
    )
    jobs.head_trips(spark, trip_file, str(tmp_path / "csv"), 2345)
    assert read_csv_rows(tmp_path / "csv") == [
        {number: str(n), "row_rank": str(-n)} for n in range(2345)
    ]
    assert (
        max(
            len(part.read_text().splitlines())
            for part in (tmp_path / "csv").glob("*.csv")
        )
        < 2345 / 4
    )


def test_head_trips_skips_later_files_and_sorts_null_row_numbers_last(spark, tmp_path):
    source_df = read_layer(spark, stored(spark.range(0, 40, 1, 4), tmp_path / "trips"))
    for count in (0, 10, 13, 99):
        assert collect_column(trips.head_trips(source_df, count), "id") == list(
            range(min(count, 40))
        )
    head_df = trips.head_trips(source_df, 13)
    # Corrupt the last file to verify that it is not read.
    max((tmp_path / "trips").glob("*.parquet")).write_bytes(b"unreadable")
    assert collect_column(head_df, "id") == list(range(13))
    with_nulls_df = make_df(spark, "row_no long", [(None,), (5,), (None,), (2,)])
    assert [row.row_no for row in trips.head_trips(with_nulls_df, 3).collect()] == [
        2,
        5,
        None,
    ]
