"""Property-based tests that strings and doubles round-trip unchanged through CSV files and JSON events."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import make_df, collect_dicts
from tripstrata import schemas
from tripstrata.operators.events import encode_events, parse_events
from tripstrata.sources.csv_files import read_csv, write_csv

TEXT = st.text(
    st.sampled_from(' ,"\\\r\n\t#{[\0\ufeff') | st.characters(codec="utf-8"),
    min_size=1,
    max_size=12,
)
ROWS = st.lists(
    st.tuples(TEXT, st.floats(allow_nan=False), TEXT), min_size=40, max_size=80
)
FEW_LARGE_EXAMPLES = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("round-trips") / "csv")


def exactly(rows) -> list[tuple]:
    return sorted(
        (first, number, math.copysign(1, number), last) for first, number, last in rows
    )


@FEW_LARGE_EXAMPLES
@given(rows=ROWS)
def test_csv(spark, folder, rows):
    df = make_df(spark, "first string, number double, last string", rows)
    write_csv(df, folder)
    assert exactly(
        row.values() for row in collect_dicts(read_csv(spark, folder, df.schema))
    ) == exactly(rows)


@FEW_LARGE_EXAMPLES
@given(rows=ROWS)
def test_json(spark, rows):
    fields = ("vehicle_id", "speed", "event_time")
    input_df = make_df(spark, schemas.EVENT, (dict(zip(fields, row)) for row in rows))
    parsed_df = parse_events(encode_events(input_df)).select(*fields)
    assert exactly(row.values() for row in collect_dicts(parsed_df)) == exactly(rows)
