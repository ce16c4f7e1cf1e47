"""Helpers for building small test DataFrames and collecting results as Python values."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata import schemas
from tripstrata.sources.tables import Table, overwrite_layer

NAN = math.nan
START = datetime(2026, 1, 1, tzinfo=UTC)

_DEFAULT_VALUES = {
    "vehicle_id": "A",
    "event_time": START,
    "pickup_location_id": 1,
    "dropoff_location_id": 2,
    "trip_miles": 1.0,
    "trip_time": 600.0,
    "base_passenger_fare": 5.0,
    "latitude": 21.0,
    "longitude": 106.6,
    "speed": 30.0,
    "ingestion_time": START + timedelta(days=40),
}


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2026-01-01 00:00 UTC."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings, filling omitted columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def events(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a bronze DataFrame with one event per mapping, each overriding a valid default row."""
    rows = [_DEFAULT_VALUES | dict(override) for override in overrides]
    rows_with_date = (
        {"event_date": row["event_time"] and row["event_time"].date()} | row
        for row in rows
    )
    return make_df(spark, schemas.BRONZE, rows_with_date)


def points(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a serving DataFrame with one point per mapping, each overriding the default row. IDs start at 1."""
    rows = (
        {"id": n} | _DEFAULT_VALUES | dict(override)
        for n, override in enumerate(overrides, start=1)
    )
    return make_df(spark, schemas.SERVING, rows)


def stored(df: DataFrame, path: object) -> Table:
    overwrite_layer(df, Table(str(path)))
    return Table(str(path))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted ascending, nulls first, replacing NaN with the string "NaN"."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple("NaN" if value != value else value for value in row.values())
        for row in collect_dicts(selected_df.orderBy(*selected_df.columns))
    ]


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in values(df, column)]
