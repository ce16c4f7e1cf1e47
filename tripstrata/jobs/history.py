"""Daily history of gold (SCD Type 2), stored as a plain table that any tool can read.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current
version). The table is partitioned by close date, with a separate partition for current versions.
Adding a day therefore reads and writes only two partitions, regardless of the history's length.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.functions.times import event_date, midnight
from tripstrata.jobs.increments import filter_by_ingestion_time
from tripstrata.operators.layers import filter_valid_events
from tripstrata.operators.totals import GOLD_SUM_COLUMNS, vehicle_sums
from tripstrata.sources.tables import (
    Table,
    rebalance_by,
    overwrite_partitions,
    read_for_rebuild,
    read_or_empty,
    require_partitioning,
)
from tripstrata.sources.workspace import checkpoint_df

CURRENT_PARTITION = "never"

_PARTITION_COLUMNS = ["closed_on"]


def read_gold_history(
    spark: SparkSession, history: Table, closed_from: date | None = None
) -> DataFrame:
    """Read the stored versions, pruning partitions closed before ``closed_from`` if given."""
    versions_df = read_or_empty(spark, history, schemas.GOLD_HISTORY)
    if closed_from is None:
        return versions_df
    return versions_df.filter(
        (F.col("closed_on") == CURRENT_PARTITION)
        | (F.col("closed_on").try_cast("date") >= closed_from)
    )


def extend_gold_history(
    spark: SparkSession,
    bronze: Table,
    history: Table,
    since: date | None = None,
    before: date | None = None,
) -> None:
    """Add a version per vehicle and UTC ingestion date in the range, and close the superseded versions.

    Earlier events are not read. Reprocessing a date changes nothing unless it has new rows, and skipped
    dates can be backfilled. After a failure, rerun the same range before processing any other.
    """
    require_partitioning(spark, history, _PARTITION_COLUMNS)
    key_cols = ["vehicle_id", "valid_from"]
    delta_cols = [f"added_{name}" for name in GOLD_SUM_COLUMNS]
    events_df = read_for_rebuild(spark, bronze, schemas.BRONZE, history)
    valid_df = filter_valid_events(
        filter_by_ingestion_time(
            events_df, since and midnight(since), before and midnight(before)
        )
    )
    updates_df = vehicle_sums(
        valid_df, event_date("ingestion_time").alias("valid_from")
    ).select(*key_cols, *GOLD_SUM_COLUMNS)
    updates_df = updates_df.withColumns(
        {delta: F.col(name) for delta, name in zip(delta_cols, GOLD_SUM_COLUMNS)}
    )
    existing_df = read_gold_history(spark, history, since).select(*updates_df.columns)
    union_df = updates_df.withColumn("is_stored", F.lit(False)).union(
        existing_df.withColumn("is_stored", F.lit(True))
    )
    most_complete_sums = F.max_by(
        F.struct(*GOLD_SUM_COLUMNS, *delta_cols),
        F.struct("added_trip_count", "is_stored"),
    )
    daily_df = (
        union_df.groupBy(*key_cols)
        .agg(most_complete_sums.alias("sums"))
        .select(*key_cols, "sums.*")
    )

    # Each vehicle has at most one row per day. Its row from before the range seeds the running totals.
    window = Window.partitionBy("vehicle_id").orderBy("valid_from")
    is_baseline = F.col("valid_from") < F.lit(since)
    increments = (
        F.when(is_baseline, F.col(name)).otherwise(F.col(delta))
        for name, delta in zip(GOLD_SUM_COLUMNS, delta_cols)
    )
    versions_df = (
        daily_df.withColumns(
            {
                name: F.sum(expr).over(window)
                for name, expr in zip(GOLD_SUM_COLUMNS, increments)
            }
        )
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .withColumn("avg_speed", F.try_divide("speed_sum", "speed_count"))
        .withColumn(
            "closed_on",
            F.coalesce(F.col("valid_to").cast("string"), F.lit(CURRENT_PARTITION)),
        )
    )
    versions_df = checkpoint_df(versions_df.select(*schemas.GOLD_HISTORY.names))
    # Write closed versions before overwriting the current partition, so a failure cannot lose a version.
    for predicate in ("valid_to IS NOT NULL", "valid_to IS NULL"):
        overwrite_partitions(
            rebalance_by(versions_df.filter(predicate), _PARTITION_COLUMNS),
            history,
            _PARTITION_COLUMNS,
        )


def gold_as_of(spark: SparkSession, history: Table, day: date) -> DataFrame:
    """Return a point-in-time snapshot of gold, equivalent to a full rebuild at the end of a UTC date."""
    versions_df = read_gold_history(spark, history, day).filter(
        F.col("valid_from") <= day
    )
    return versions_df.filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > day)
    ).select(*schemas.GOLD.names)
