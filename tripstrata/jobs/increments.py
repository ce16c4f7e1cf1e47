"""Jobs that update silver and gold incrementally, without a full rebuild."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.functions.times import epoch_day, event_date, is_on_days
from tripstrata.jobs.totals import GOLD
from tripstrata.operators.layers import filter_valid_events
from tripstrata.operators.totals import add_up_vehicles, vehicle_sums
from tripstrata.sources.loads import LOAD_ID
from tripstrata.sources.tables import (
    Table,
    repartition_by_date_volume,
    overwrite_partitions,
    read_for_rebuild,
    read_layer,
)

log = logging.getLogger(__name__)


def filter_by_ingestion_time(
    events_df: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    """Return the rows ingested in ``[since, before)``. Both bounds are optional."""
    if since is not None:
        events_df = events_df.filter(F.col("ingestion_time") >= since)
    if before is not None:
        events_df = events_df.filter(F.col("ingestion_time") < before)
    return events_df


def refresh_silver_dates(
    spark: SparkSession,
    bronze: Table,
    silver: Table,
    since: datetime | None = None,
    before: datetime | None = None,
) -> list[str]:
    """Overwrite the silver partitions with valid rows ingested at or after ``since``, and return their dates.

    Each partition is rebuilt from all its bronze rows ingested prior to ``before``, so reruns are idempotent.
    Other partitions are left untouched. Without ``since``, the whole table is written.
    """
    valid_df = filter_valid_events(
        filter_by_ingestion_time(
            read_for_rebuild(spark, bronze, schemas.BRONZE, silver), None, before
        )
    )
    affected_dates_df = filter_by_ingestion_time(valid_df, since, None).select(
        epoch_day(), event_date().cast("string")
    )
    affected_dates = dict(affected_dates_df.distinct().collect())
    if affected_dates:
        updates_df = valid_df.filter(is_on_days(affected_dates)).withColumn(
            "event_date", event_date()
        )
        overwrite_partitions(
            repartition_by_date_volume(updates_df), silver, ["event_date"]
        )
    log.info("Rewrote %d dates of %s", len(affected_dates), silver.path)
    return [affected_dates[day] for day in sorted(affected_dates)]


def merge_into_gold(events_df: DataFrame, gold: Table, load_id: str) -> None:
    """Merge valid bronze events into gold's running totals. Replaying a load id replaces that load.

    Writes only one row per vehicle in the load.
    """
    GOLD.add(vehicle_sums(filter_valid_events(events_df)), gold, load_id)


def merge_gold_increment(
    spark: SparkSession,
    bronze: Table,
    gold: Table,
    load_id: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> None:
    """Merge the rows ingested in a time range into gold, once per load id, without reprocessing older events.

    The table stores sums alongside its averages, so initialize it with this job rather than a full rebuild.
    """
    merge_into_gold(
        filter_by_ingestion_time(
            read_layer(spark, bronze, schemas.BRONZE), since, before
        ),
        gold,
        load_id,
    )


def read_merge_actions(spark: SparkSession, gold: Table, load_id: str) -> DataFrame:
    """Return gold's totals with each vehicle's ``merge_action`` for ``load_id``, which must be the latest load."""
    is_current_load = F.col(LOAD_ID) == load_id
    action = (
        F.when(F.bool_and(is_current_load), "inserted")
        .when(F.bool_or(is_current_load), "updated")
        .otherwise("unchanged")
    )
    merged_df = add_up_vehicles(GOLD.loads(spark, gold), action.alias("merge_action"))
    return merged_df.select(*schemas.GOLD.names, "merge_action")
