"""Discover the predefined queries by name and load their equivalent SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "layers",
    "serving",
    "dashboard",
    "spatial",
    "fleet",
    "zones",
    "streams",
    "predictions",
    "steps",
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the ``AREAS`` packages, keyed by name."""
    modules = (import_module(f"{__package__}.{area}") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def expand_fragments(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the matching SQL file in ``fragments``."""
    fragments_dir = resources.files(__package__) / "fragments"
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: expand_fragments(
            (fragments_dir / f"{match[1]}.sql").read_text("utf-8").strip()
        ),
        sql,
    )


def load_equivalent_sql(query: Query) -> str | None:
    """Return the query's DuckDB statement with each ``{{fragment}}`` expanded, or None if it has none.

    The statement expects the data directory's tables as views of the same names, and a UTC session time zone.
    """
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return expand_fragments(sql_file.read_text("utf-8")) if sql_file.is_file() else None
