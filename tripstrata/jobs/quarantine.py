"""Replay repaired rows from the quarantine into silver idempotently, although neither table has a primary key.

A repaired row retains its original coordinates, so silver itself records which rows have been
replayed, and how many duplicates of each. A run appends only the missing rows, then rebuilds the
quarantine from bronze. After a failure at any step, rerunning the job completes the replay.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.functions.validity import passes
from tripstrata.operators.layers import get_rejected_events
from tripstrata.operators.multisets import subtract_rows
from tripstrata.operators.quality import fingerprint, fingerprint_aggregates
from tripstrata.operators.repairs import (
    restore_bronze_rows,
    repair_positions,
    zone_centres,
)
from tripstrata.sources.tables import (
    Table,
    append_layer,
    overwrite_layer,
    read_for_rebuild,
    read_layer,
    read_or_empty,
)
from tripstrata.sources.workspace import checkpoint_df

log = logging.getLogger(__name__)


def read_repaired(spark: SparkSession, silver: Table) -> DataFrame:
    """Return the silver rows replayed from the quarantine, with their ``repair`` and reported coordinates."""
    return read_layer(spark, silver, schemas.REPAIRED_SILVER).filter(
        F.col("repair").isNotNull()
    )


def _scan_for_rejects(events_df: DataFrame) -> tuple[DataFrame, int, tuple[int, int]]:
    """Return the rejected rows, valid row count and ``fingerprint`` of bronze in a single scan."""
    # There is no shuffle before the checkpoint, so a retried task is counted only once.
    observation = Observation()
    observed_df = events_df.observe(
        observation,
        F.count_if(passes()).alias("valid"),
        *fingerprint_aggregates(events_df),
    )
    rejected_df = checkpoint_df(
        get_rejected_events(observed_df).select(*events_df.columns)
    )
    metrics = observation.get
    return rejected_df, metrics["valid"], (metrics["count"], int(metrics["checksum"]))


def replay_quarantine(
    spark: SparkSession, bronze: Table, silver: Table, quarantine: Table
) -> int:
    """Repair quarantined rows with recoverable positions, move them into silver, and return the number moved.

    Silver and the quarantine must have been built by ``quarantine_rejects`` from the current bronze table.
    Existing silver files are not modified, and a second run moves no rows.
    """
    rejected_df, valid_count, bronze_fingerprint = _scan_for_rejects(
        read_for_rebuild(spark, bronze, schemas.BRONZE, silver, quarantine)
    )
    silver_df = read_layer(spark, silver, schemas.REPAIRED_SILVER)
    is_originally_valid = F.col("repair").isNull()
    silver_valid_count, already_moved_count = silver_df.agg(
        F.count_if(is_originally_valid), F.count("repair")
    ).first()
    if silver_valid_count != valid_count:
        raise ValueError(
            f"{silver.path} was not made from all of {bronze.path}. Rebuild it with its quarantine first."
        )
    # Exclude repaired rows so that every run computes the same zone centres.
    centres = zone_centres(silver_df.filter(is_originally_valid), "pickup_location_id")
    quarantined_df = read_or_empty(spark, quarantine, schemas.BRONZE)
    already_moved_df = (
        read_repaired(spark, silver) if already_moved_count else silver_df.limit(0)
    )
    pending_df = subtract_rows(quarantined_df, restore_bronze_rows(already_moved_df))
    repaired_df = checkpoint_df(
        repair_positions(pending_df, centres).filter(F.col("repair").isNotNull())
    )
    if moved_count := repaired_df.count():
        append_layer(repaired_df, silver)
    unrepairable_df = repair_positions(rejected_df, centres).filter(
        F.col("repair").isNull()
    )
    overwrite_layer(
        get_rejected_events(restore_bronze_rows(unrepairable_df)), quarantine
    )

    restored_df = restore_bronze_rows(
        read_layer(spark, silver, schemas.REPAIRED_SILVER)
    )
    if (
        fingerprint(restored_df.union(read_layer(spark, quarantine, schemas.BRONZE)))
        != bronze_fingerprint
    ):
        raise RuntimeError(
            f"{silver.path} and {quarantine.path} do not add up to {bronze.path}."
        )
    log.info("Moved %d repaired rows into %s", moved_count, silver.path)
    return moved_count
