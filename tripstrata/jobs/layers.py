"""Idempotent jobs that rebuild a layer from its upstream layer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.operators import estimates, layers
from tripstrata.operators.quality import fingerprint
from tripstrata.sources.tables import (
    Table,
    repartition_by_date_volume,
    overwrite_layer,
    read_for_rebuild,
    read_layer,
)

log = logging.getLogger(__name__)


def build_silver(spark: SparkSession, bronze: Table, silver: Table) -> None:
    """Overwrite silver with the bronze rows that have keys and valid coordinates."""
    events_df = read_for_rebuild(spark, bronze, schemas.BRONZE, silver)
    overwrite_layer(layers.filter_valid_events(events_df), silver)
    log.info("Rebuilt silver in %s", silver.path)


def quarantine_rejects(
    spark: SparkSession, bronze: Table, silver: Table, quarantine: Table
) -> None:
    """Rebuild silver, and write rejected rows to a quarantine table with the validation rules they failed."""
    events_df = read_for_rebuild(spark, bronze, schemas.BRONZE, silver, quarantine)
    overwrite_layer(layers.filter_valid_events(events_df), silver)
    overwrite_layer(layers.get_rejected_events(events_df), quarantine)
    valid_count, rejected_count = (
        read_layer(spark, t, schemas.BRONZE).count() for t in (silver, quarantine)
    )
    if valid_count + rejected_count != (bronze_count := events_df.count()):
        raise RuntimeError(
            f"Bronze has {bronze_count} rows, but {valid_count} were kept and {rejected_count} rejected."
        )
    log.info("Kept %d rows and quarantined %d", valid_count, rejected_count)


def deduplicate_silver(spark: SparkSession, bronze: Table, target: Table) -> None:
    """Rebuild a deduplicated silver table with only the latest version of each valid event."""
    events_df = read_for_rebuild(spark, bronze, schemas.BRONZE, target)
    overwrite_layer(
        layers.get_latest_versions(layers.filter_valid_events(events_df)), target
    )


def build_gold(spark: SparkSession, silver: Table, gold: Table) -> None:
    """Overwrite gold with each vehicle's average speed and trip count."""
    events_df = read_for_rebuild(spark, silver, schemas.BRONZE, gold)
    overwrite_layer(layers.vehicle_summary(events_df), gold)
    log.info("Rebuilt gold in %s", gold.path)


def build_daily_summary(spark: SparkSession, source: Table, target: Table) -> None:
    """Rebuild the summary of speeds, miles and fares per vehicle and day from bronze or silver."""
    events_df = read_for_rebuild(spark, source, schemas.BRONZE, target)
    overwrite_layer(
        layers.vehicle_daily_summary(layers.filter_valid_events(events_df)), target
    )


def build_vehicle_sketches(spark: SparkSession, source: Table, target: Table) -> None:
    """Rebuild the daily sketches used to estimate the distinct vehicle count for any date range."""
    events_df = read_for_rebuild(spark, source, schemas.BRONZE, target)
    overwrite_layer(
        estimates.daily_vehicle_sketches(layers.filter_valid_events(events_df)), target
    )


def compact_bronze(spark: SparkSession, bronze: Table, target: Table) -> None:
    """Write a compacted copy of bronze, partitioned by event date, and verify that it has the same rows.

    Each date's file count is proportional to its row count, so skewed dates are spread across many tasks.
    """
    events_df = read_for_rebuild(spark, bronze, schemas.BRONZE, target)
    overwrite_layer(
        repartition_by_date_volume(events_df), target, partition_by=["event_date"]
    )
    source_fingerprint = fingerprint(events_df)
    if fingerprint(read_layer(spark, target, schemas.BRONZE)) != source_fingerprint:
        raise RuntimeError(
            f"{target.path} does not hold the same rows as {bronze.path}."
        )
    log.info("Compacted %d rows into %s", source_fingerprint[0], target.path)


def describe_dates(bronze_df: DataFrame) -> DataFrame:
    """Return the row count, distinct vehicle count, latest ingestion time and file count per ``event_date``."""
    return bronze_df.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("vehicle_id").alias("vehicle_count"),
        F.max("ingestion_time").alias("last_ingestion_time"),
        F.count_distinct("_metadata.file_name").alias("file_count"),
    )
