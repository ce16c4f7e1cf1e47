"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; the last two fields are optional."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(num_partitions)


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ba be bi bo bu da de di do du ka ke ki ko ku ma me mi mo mu",
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in every column, empty and blank texts, a text over 1 MB, and duplicates."""
    texts = [
        None,
        "",
        " \t\n",
        "?!",
        "x" * 70_000,
        "Ünï 中文 🙂 a\x00b",
        generate_text(-1, 200_000),
    ]
    duplicate_row = (first_id + len(texts), generate_text(-2, 30), None, None)
    rows = [(first_id + i, text, None, None) for i, text in enumerate(texts)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, generate_text(-3, 30), None, None),
    ]


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus a dotted name and a map column."""
    common_names = (
        "count",
        "node",
        "kept",
        "size",
        "row_rank",
        "period",
        "labels",
        "key",
        "first",
    )
    extra_columns = {name: F.lit("extra") for name in (*common_names, *names)}
    return docs.withColumns(
        extra_columns
        | {"with.dot": F.lit(1), "a_map": F.create_map(F.lit("k"), F.lit(1))}
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
