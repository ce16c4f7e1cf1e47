"""Data quality audits for the message topic and the bronze, silver and serving layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import nan_to_null
from tripstrata.functions.times import SECOND, event_date, period_start, seconds_between
from tripstrata.functions.validity import passes
from tripstrata.operators.events import with_event
from tripstrata.operators.ordering import number_rows
from tripstrata.operators.quantiles import exact_median
from tripstrata.operators.serving import serving_projection
from tripstrata.schemas import POINT_COLUMNS


def audit_topic(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps, and unreadable and resent messages per topic partition.

    A message counts as resent if an earlier one in any partition has an identical payload. Resends are
    derived by subtracting first occurrences, and SHA-256 digests are shuffled instead of payloads.
    """
    partition_stats = (
        with_event(messages)
        .groupBy("topic_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            F.count_if(F.col("event").isNull()).alias("unreadable_count"),
            F.count("payload").alias("payload_count"),
        )
    )
    first_occurrence_counts = (
        messages.filter(F.col("payload").isNotNull())
        .groupBy(F.unhex(F.sha2("payload", 256)))
        .agg(F.min(F.struct("broker_time", "topic_partition")).alias("first"))
        .groupBy("first.topic_partition")
        .agg(F.count("*").alias("first_count"))
    )
    return partition_stats.join(
        first_occurrence_counts, "topic_partition", "left"
    ).selectExpr(
        "topic_partition",
        "message_count",
        "first_offset",
        "last_offset",
        "last_offset - first_offset + 1 - message_count AS skipped_offsets",
        "unreadable_count",
        "payload_count - coalesce(first_count, 0) AS resent_count",
    )


def bronze_quality_report(
    bronze_df: DataFrame, late_threshold_seconds: float = 3600.0
) -> DataFrame:
    """Report volume, validity and ingestion lag per UTC ingestion date."""
    lag = F.col("lag")
    lag_df = bronze_df.withColumns(
        {
            "ingestion_date": event_date("ingestion_time"),
            "lag": seconds_between("event_time", "ingestion_time"),
        }
    )
    counts = lag_df.groupBy("ingestion_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ingestion_time").alias("batch_count"),
        F.count_if(passes()).alias("valid_count"),
        F.count_if(nan_to_null("speed").isNull()).alias("no_speed_count"),
        F.count_if(lag > late_threshold_seconds).alias("late_count"),
        F.count_if(lag < 0).alias("future_count"),
    )
    medians = exact_median(lag_df, ["ingestion_date"], lag, "median_lag_seconds")
    return counts.join(medians, "ingestion_date", "left")


def find_ingestion_outages(
    bronze_df: DataFrame, gap_threshold_seconds: int = 1800
) -> DataFrame:
    """Find gaps between batches longer than ``gap_threshold_seconds``, with the backlog after each.

    Batches in the same tumbling window of that length cannot have an outage between them, so they
    are pre-aggregated, leaving only a few dozen rows per day to sort.
    """
    batches = bronze_df.groupBy("ingestion_time").agg(F.count("*").alias("rows"))
    periods = batches.groupBy(
        period_start("ingestion_time", gap_threshold_seconds * SECOND).alias("period")
    ).agg(
        F.min("ingestion_time").alias("resumed_at"),
        F.max("ingestion_time").alias("stopped_at"),
        F.min_by("rows", "ingestion_time").alias("backlog_rows"),
    )
    numbered_periods = number_rows(periods, ["period"])
    previous_periods = numbered_periods.selectExpr(
        "row_rank + 1 AS row_rank", "stopped_at"
    )
    gaps = previous_periods.join(
        numbered_periods.drop("stopped_at"), "row_rank"
    ).select(
        "stopped_at",
        "resumed_at",
        seconds_between("stopped_at", "resumed_at").alias("silent_seconds"),
        "backlog_rows",
    )
    return gaps.filter(F.col("silent_seconds") > gap_threshold_seconds)


def reconcile_layers(silver_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Compare silver and serving row counts per UTC date, including missing and surplus rows.

    Duplicates are counted: a point that appears twice in silver and once in serving is one missing row.
    """
    combined_df = serving_projection(silver_df).withColumn("is_served", F.lit(False))
    combined_df = combined_df.union(
        serving_projection(serving_df).withColumn("is_served", F.lit(True))
    )
    point_counts = combined_df.groupBy(*POINT_COLUMNS).agg(
        F.expr("count_if(NOT is_served) AS in_silver"),
        F.expr("count_if(is_served) AS in_served"),
    )
    return point_counts.groupBy(event_date().alias("event_date")).agg(
        F.sum("in_silver").alias("silver_rows"),
        F.sum("in_served").alias("served_rows"),
        F.expr("sum(greatest(in_silver - in_served, 0)) AS missing_rows"),
        F.expr("sum(greatest(in_served - in_silver, 0)) AS surplus_rows"),
    )


def fingerprint_aggregates(df: DataFrame) -> tuple[Column, Column]:
    """Return the ``count`` and ``checksum`` aggregates of ``fingerprint`` for use in an existing scan."""
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    checksum = F.expr(
        f"coalesce(sum(CAST(xxhash64({hash_args}) AS DECIMAL(20, 0))), 0)"
    )
    return F.count("*").alias("count"), checksum.alias("checksum")


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return a table's row count and an order-independent checksum (the sum of its row hashes).

    Comparing two fingerprints requires one scan of each table and shuffles neither.
    """
    count, checksum = df.select(*fingerprint_aggregates(df)).first()
    return count, int(checksum)
