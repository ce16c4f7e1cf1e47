"""Idempotent writes that are safe to retry.

A load is one batch of rows, such as a streaming micro-batch, with an id that is stable across retries.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tripstrata.sources.tables import (
    Table,
    rebalance_by,
    overwrite_partitions,
    read_or_empty,
    require_partitioning,
)

LOAD_ID = "load_id"
STORED_AT = "stored_at"


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id, re.ASCII):
        raise ValueError(f"A load id names a folder, which {load_id!r} cannot.")
    return load_id


def append_idempotent(
    rows: DataFrame,
    table: Table,
    load_id: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Append rows partitioned by load id, so that a retry overwrites them instead of adding duplicates.

    Files are sorted by ``sort_by`` to enable data skipping for filters on those columns.
    """
    tagged = rebalance_by(rows, partition_by).withColumn(
        LOAD_ID, F.lit(_validate_load_id(load_id))
    )
    if sort_by:
        tagged = tagged.sortWithinPartitions(*partition_by, LOAD_ID, *sort_by)
    overwrite_partitions(tagged, table, [*partition_by, LOAD_ID])


def with_load_id(schema: StructType) -> StructType:
    """Return the schema extended with the load id column that ``append_idempotent`` adds."""
    return StructType([*schema, StructField(LOAD_ID, StringType())])


def exclude_load(rows: DataFrame, load_id: str) -> DataFrame:
    """Filter out rows written by a previous attempt of this load, and drop the load id column."""
    return rows.filter(F.col(LOAD_ID) != load_id).drop(LOAD_ID)


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate table with one logical row per key, to which each load appends partial aggregates.

    Partial aggregates are ordinary rows of ``schema``, partitioned by load, and ``combine`` merges them
    by key on read. Existing data is never rewritten, so the cost of a load does not grow with the
    table's history. Filters on ``partition_by`` benefit from partition pruning.
    """

    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()

    def add(self, partials: DataFrame, table: Table, load_id: str) -> None:
        timestamped = partials.select(
            *self.schema.names, F.current_timestamp().alias(STORED_AT)
        )
        append_idempotent(timestamped, table, load_id, self.partition_by)

    def loads(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the stored partial aggregates, each with its load id and write timestamp."""
        require_partitioning(spark, table, [*self.partition_by, LOAD_ID])
        return read_or_empty(
            spark, table, with_load_id(self.schema).add(STORED_AT, TimestampType())
        )

    def combined(self, partials: DataFrame) -> DataFrame:
        return self.combine(partials.select(*self.schema.names)).select(
            *self.schema.names
        )

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return the current aggregate for each key."""
        return self.combined(self.loads(spark, table))
