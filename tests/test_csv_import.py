"""CSV record splitting matches a sequential parse of each file. All files are synthetic, and many are malformed."""

import csv
import io
import random
import re

import pandas as pd
import pyarrow.parquet as pq

from tests.rows import at, values
from tripstrata import schemas
from tripstrata.jobs import trips
from tripstrata.settings import MIN_SLICE_ROWS
from tripstrata.sources.csv_files import TRIP_HEADER, read_trip_records
from tripstrata.sources.csv_records import join_quoted_lines, read_lines
from tripstrata.sources.tables import Table, read_layer
from tripstrata.sources.topics import FolderTopic

HEADER = [*TRIP_HEADER, "dispatch_note"]
NOTES = [
    "a\nb",
    '2,\r\n"x"',
    "\n",
    "\r",
    "\n\n" + ",".join(HEADER) + "\n",
    "x\n" + "," * 10 + "\ny",
    " a\0,",
    '"',
]


def reference_split_records(
    content: str, num_fields: int, header: str
) -> list[tuple[int, str]]:
    """Return the starting line number and text of each record and of each line outside a record."""
    field = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*)'
    pattern = re.compile(
        rf"((?!{header}){field}(?:,{field}){{{num_fields - 1}}}|[^\r\n]*)(?:\r\n|\r|\n|\Z)"
    )
    records, line_no = [], 1
    for match in pattern.finditer(content):
        records += [(line_no, match[1])] * bool(match[0])
        line_no += len(re.findall(r"\r\n|\r|\n", match[0]))
    return records


def test_random_quotes_and_newlines_across_input_splits(
    spark, tmp_path, configure, either_scale
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    rng = random.Random(1)
    tokens = ['"', '"', ",", ',"', '",', "\n", "\n", "\r\n", "\r", "a", '""', "\nh,"]
    contents = ["".join(rng.choices(tokens, k=size)) for size in (6000, 40, 40, 1)]
    contents += ['","x\n' * 3, '"\n' + '",a\n,"\n"\n' * 9]
    for file_no, content in enumerate(contents):
        (tmp_path / f"{file_no}.csv").write_bytes(content.encode())
    lines = read_lines(spark, str(tmp_path))
    actual = values(join_quoted_lines(lines, 2, lines.csv_line.startswith("h,")))
    assert [(int(path[-5]), *rest) for path, *rest in actual] == [
        (file_no, *record)
        for file_no, content in enumerate(contents)
        for record in reference_split_records(content, 2, "h,")
    ]


def test_import_casts_records_and_quarantines_malformed_lines(spark, tmp_path):
    input_dir, buffer = tmp_path / "in", io.StringIO()
    input_dir.mkdir()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(
        [HEADER, *(["V", *[""] * 9, note] for note in NOTES)]
    )
    (input_dir / "a b+c.csv").write_bytes(b"\xef\xbb\xbf" + buffer.getvalue().encode())
    malformed = [
        'V,,,,,,,,,,"never closed',
        "too,few",
        " ",
        'V,,,,,,,,,,5" nail x',
        "," * 11,
    ]
    lines = [
        ",".join(HEADER),
        " v ,2026-01-01 00:00:01.000002,132.0, 7 ,0.1,9007199254740993,-2,NaN,1e999,n/a,",
        "",
        *malformed,
        ",".join(HEADER),
        '"",2026-01-01T07:00:00+07:00,1e12,,,60.0,,,,,null',
        "V,01/02/2026,,,,,,,,,",
    ]
    (input_dir / "day.csv").write_text("\n".join(lines))
    (input_dir / "other.txt").write_text("not matched by the pattern")
    target = Table(str(tmp_path / "trips"))
    quarantine = Table(str(tmp_path / "quarantine"))
    report = trips.import_trip_csv(spark, f"{input_dir}/*.csv", target, quarantine)
    assert values(report.drop("file_path")) == [
        ("a b+c.csv", len(NOTES), 0),
        ("day.csv", 3, 5),
    ]
    assert values(
        read_layer(spark, target),
        "file_name",
        "record_no",
        *schemas.TRIP_RECORD.names[1:],
    ) == [
        *(
            ("a b+c.csv", record_no, "V", *[None] * 9, note)
            for record_no, note in enumerate(NOTES, 1)
        ),
        (
            "day.csv",
            1,
            " v ",
            at(1.000002),
            132,
            7,
            0.1,
            9007199254740993,
            -2.0,
            None,
            float("inf"),
            None,
            None,
        ),
        (
            "day.csv",
            7,
            None,
            at(),
            None,
            None,
            None,
            60,
            None,
            None,
            None,
            None,
            "null",
        ),
        ("day.csv", 8, "V", *[None] * 10),
    ]
    rejected = values(
        read_layer(spark, quarantine), "record_no", "line_no", "rejected_line"
    )
    assert rejected == [
        (record_no, record_no + 2, line) for record_no, line in enumerate(malformed, 2)
    ]


def test_large_file_is_numbered_in_parallel_despite_few_shuffle_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    configure(MIN_SLICE_ROWS.key, 10)
    # Some multiline records and runs of blank lines are longer than the chunks used to count lines.
    notes = [str(i) + "\nmore" * (25 if i % 100 == 7 else 0) for i in range(2000)]
    records = [
        f'V,,,,,,,,,,"{note}"' + "\n" * (30 if i % 150 == 9 else 1)
        for i, note in enumerate(notes)
    ]
    (tmp_path / "month.csv").write_text(",".join(HEADER) + "\n" + "".join(records))
    target = Table(str(tmp_path / "trips"))
    quarantine = Table(str(tmp_path / "quarantine"))
    trips.import_trip_csv(spark, str(tmp_path / "month.csv"), target, quarantine)
    assert values(read_layer(spark, target), "record_no", "dispatch_note") == list(
        enumerate(notes, 1)
    )
    assert (
        max(pq.read_metadata(part).num_rows for part in tmp_path.glob("trips/part-*"))
        < len(notes) / 4
    )


def test_csv_written_by_pandas_yields_one_event_per_trip(spark, tmp_path, data_dir):
    source = pd.read_parquet(f"{data_dir}/trip_records.parquet")
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    source.loc[: len(NOTES) - 1, "dispatch_note"] = NOTES
    source.to_csv(input_dir / "month.csv", index=False)
    source.head(10).assign(dispatch_note=None).to_csv(
        input_dir / "plain.csv", index=False
    )
    assert (
        trips.publish_trips(
            spark, f"{input_dir}/*.csv", FolderTopic(str(tmp_path / "topic"))
        )
        == len(source) + 10
    )
    actual = values(
        read_trip_records(spark, str(input_dir / "month.csv")).selectExpr(
            "bigint(row_no)"
        )
    )
    assert [row_no for (row_no,) in actual] == sorted(source.row_no)
