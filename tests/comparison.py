"""Comparing a query's result with that of a DuckDB statement."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripstrata.plans.data_folder import TABLE_SCHEMAS

# Distances are promised to a millimetre; sums differ only by the order of their terms.
_ABSOLUTE_TOLERANCE = {"distance_m": 1e-3}
_TOLERANCE = 1e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB session in UTC with a view of each table of a data folder."""
    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        database.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return database


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Rows ordered by their exact columns first, so that tiny differences do not reorder them."""
    floats = [pa.types.is_floating(kind) for kind in table.schema.types]

    def key(row: tuple) -> tuple:
        exact = tuple(
            repr(value) for value, is_float in zip(row, floats) if not is_float
        )
        rough = tuple(
            f"{value:.6e}" if value else ""
            for value, is_float in zip(row, floats)
            if is_float
        )
        return exact, rough, repr(row)

    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=key)


def _values_match(name: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        tolerance = _ABSOLUTE_TOLERANCE.get(name, _TOLERANCE)
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-11, abs_tol=tolerance
        )
    return actual == expected


def _type_names(kinds: Iterable[pa.DataType]) -> list[str]:
    return [str(kind).split("[")[0].replace(" not null", "") for kind in kinds]


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """The same columns, types and rows, in any order of the rows."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual.schema.types) == _type_names(expected.schema.types)
    assert actual.num_rows == expected.num_rows
    names: Sequence[str] = actual.column_names
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, names, found, wanted)
        ), f"{found} differs from {wanted}"


def assert_matches_sql(
    result: DataFrame, database: duckdb.DuckDBPyConnection, sql: str
) -> None:
    assert_same_tables(result.toArrow(), database.sql(sql).to_arrow_table())
