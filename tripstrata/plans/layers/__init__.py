"""Plans for building silver and gold from bronze and maintaining all three layers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.jobs import erasure, history, increments, indexes, layers, quarantine
from tripstrata.operators import quality, repairs
from tripstrata.operators.layers import vehicle_summary
from tripstrata.plans.data_folder import DataFolder
from tripstrata.sources.tables import (
    rebalance_by,
    overwrite_layer,
    read_layer,
    read_or_empty,
)
from tripstrata.sources.workspace import checkpoint_df, run_concurrently

INCREMENT_START_TIME = datetime(2025, 3, 24, tzinfo=UTC)
ERASED_VEHICLES = ["V0000003", "V0000017", "FLEET02", "XE-ĐƠ-07"]


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the full bronze table."""
    data = DataFolder(spark, data_dir)
    silver = data.workspace("silver").table("silver")
    layers.build_silver(spark, data.table("bronze_events"), silver)
    return read_layer(spark, silver, schemas.BRONZE)


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold (average speed and trip count per vehicle) from a materialized silver table."""
    data = DataFolder(spark, data_dir)
    lake = data.workspace("gold")
    layers.build_silver(spark, data.table("bronze_events"), lake.table("silver"))
    layers.build_gold(spark, lake.table("silver"), lake.table("gold"))
    return read_layer(spark, lake.table("gold"), schemas.GOLD)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows that fail silver validation and return them with the rules they violate."""
    data = DataFolder(spark, data_dir)
    lake = data.workspace("quarantine")
    layers.quarantine_rejects(
        spark,
        data.table("bronze_events"),
        lake.table("silver"),
        lake.table("quarantine"),
    )
    return read_layer(spark, lake.table("quarantine"))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined rows with recoverable coordinates into silver and return each with the repair applied."""
    data = DataFolder(spark, data_dir)
    lake = data.workspace("replay")
    tables = data.table("bronze_events"), lake.table("silver"), lake.table("quarantine")
    layers.quarantine_rejects(spark, *tables)
    quarantine.replay_quarantine(spark, *tables)
    return quarantine.read_repaired(spark, lake.table("silver")).select(
        *schemas.BRONZE.names, "repair"
    )


def deduplicate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver, keeping the latest version of each resent or corrected event."""
    data = DataFolder(spark, data_dir)
    target = data.workspace("deduplicate").table("silver")
    layers.deduplicate_silver(spark, data.table("bronze_events"), target)
    return read_layer(spark, target)


def vehicle_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, speeds, miles and fares per vehicle and day."""
    data = DataFolder(spark, data_dir)
    target = data.workspace("daily").table("daily")
    layers.build_daily_summary(spark, data.table("bronze_events"), target)
    return read_layer(spark, target)


def refresh_silver_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver row counts per date before and after loading the last week of ingested data."""
    data = DataFolder(spark, data_dir)
    bronze = data.table("bronze_events")
    silver = data.workspace("refresh").table("silver")

    def count_rows_by_date(count_column: str) -> DataFrame:
        silver_events = read_or_empty(spark, silver, schemas.BRONZE)
        return silver_events.groupBy("event_date").agg(F.count("*").alias(count_column))

    increments.refresh_silver_dates(spark, bronze, silver, before=INCREMENT_START_TIME)
    counts_before = checkpoint_df(count_rows_by_date("rows_before"))
    rewritten_dates = increments.refresh_silver_dates(
        spark, bronze, silver, since=INCREMENT_START_TIME
    )
    counts = counts_before.join(
        count_rows_by_date("rows_after"), "event_date", "right"
    ).fillna(0)
    return counts.withColumn(
        "rewritten", F.col("event_date").cast("string").isin(rewritten_dates)
    )


def merge_gold_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last week's increment into gold twice; the merge is idempotent, so it is applied only once."""
    data = DataFolder(spark, data_dir)
    bronze = data.table("bronze_events")
    gold = data.workspace("merge").table("gold")
    increments.merge_gold_increment(
        spark, bronze, gold, "history", before=INCREMENT_START_TIME
    )
    for _ in range(2):
        increments.merge_gold_increment(
            spark, bronze, gold, "increment", since=INCREMENT_START_TIME
        )
    return increments.read_merge_actions(spark, gold, "increment")


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily SCD Type 2 history of vehicle metrics from an initial load and the last week's increment."""
    data = DataFolder(spark, data_dir)
    bronze = data.table("bronze_events")
    history_table = data.workspace("history").table("gold")
    history.extend_gold_history(
        spark, bronze, history_table, before=INCREMENT_START_TIME.date()
    )
    history.extend_gold_history(
        spark, bronze, history_table, since=INCREMENT_START_TIME.date()
    )
    return history.read_gold_history(spark, history_table).select(
        *schemas.GOLD_HISTORY.names[:5]
    )


def erase_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase four vehicles from copies of all layers and return before/after row counts per layer and date."""
    data = DataFolder(spark, data_dir)
    bronze, silver, gold, serving = map(
        data.workspace("erase").table, ("bronze", "silver", "gold", "serving")
    )
    partition_cols = ["event_date"]
    run_concurrently(
        spark,
        lambda: overwrite_layer(
            rebalance_by(data.read("bronze_events"), partition_cols),
            bronze,
            partition_cols,
        ),
        lambda: overwrite_layer(
            rebalance_by(data.silver(), partition_cols), silver, partition_cols
        ),
        lambda: overwrite_layer(vehicle_summary(data.silver()), gold),
        lambda: indexes.index_points_by_vehicle(
            spark, data.table("gps_points"), serving
        ),
    )
    return erasure.erase_vehicles(spark, ERASED_VEHICLES, bronze, silver, gold, serving)


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of bronze and return its row, vehicle and file counts per date."""
    data = DataFolder(spark, data_dir)
    target = data.workspace("compact").table("bronze")
    layers.compact_bronze(spark, data.table("bronze_events"), target)
    return layers.describe_dates(read_layer(spark, target, schemas.BRONZE))


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze volume, validity and latency per ingestion date."""
    return quality.bronze_quality_report(
        DataFolder(spark, data_dir).read("bronze_events")
    )


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes in bronze ingestion."""
    return quality.find_ingestion_outages(
        DataFolder(spark, data_dir).read("bronze_events")
    )


def vehicle_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle IDs in silver that are likely spelling variants of a more frequent ID."""
    return repairs.find_vehicle_id_variants(DataFolder(spark, data_dir).silver())


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver with the serving table, reporting missing and excess exported points per day."""
    data = DataFolder(spark, data_dir)
    return quality.reconcile_layers(data.silver(), data.points())
