"""Plans that replay historical data through the streaming jobs and return their output tables.

Rows are replayed in batches in arrival order, and the job is stopped and restarted from its
checkpoint between batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripstrata import schemas
from tripstrata.jobs import totals
from tripstrata.plans.data_folder import DataFolder
from tripstrata.sources.tables import Table, read_or_empty
from tripstrata.sources.topics import ArchivedTopic
from tripstrata.streaming import feeds, ingest, summaries
from tripstrata.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    split_by_arrival_time,
    replay,
)


def _replay(
    data: DataFolder,
    job: Callable[..., StreamingQuery],
    inputs: tuple[Table, ...] = (),
    helpers: tuple[str, ...] = (),
    deliveries: int = 2,
) -> Table:
    """Replay bronze through ``job`` in ``deliveries`` batches and return the target table.

    ``inputs`` are the job's additional input tables, and ``helpers`` names its auxiliary tables.
    """
    lake = data.workspace(job.__name__)
    source = lake.table("bronze")
    target = lake.table("result")
    tables = (source, *inputs, target, *map(lake.table, helpers))
    replay(
        split_by_arrival_time(data.read("bronze_events"), "ingestion_time", deliveries),
        source,
        lambda: job(
            data.spark, *tables, lake.folder("progress"), AVAILABLE_NOW_TRIGGER
        ),
    )
    return target


def _replay_bronze(
    data: DataFolder, job: Callable[..., StreamingQuery], schema: StructType, **options
) -> DataFrame:
    return read_or_empty(data.spark, _replay(data, job, **options), schema)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream topic messages into silver, quarantining rows that fail validation."""
    data = DataFolder(spark, data_dir)
    lake = data.workspace("stream_silver")
    topic = ArchivedTopic(lake.table("topic"))
    silver = lake.table("silver")
    replay(
        split_by_arrival_time(data.read("gps_raw"), "broker_time", 2),
        topic.table,
        lambda: ingest.stream_silver(
            spark,
            topic,
            silver,
            lake.table("quarantine"),
            lake.folder("progress"),
            AVAILABLE_NOW_TRIGGER,
        ),
    )
    return read_or_empty(spark, silver, schemas.BRONZE).drop("ingestion_time")


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch into gold."""
    gold = _replay(DataFolder(spark, data_dir), summaries.stream_gold, deliveries=3)
    return totals.GOLD.read(spark, gold).select(*schemas.GOLD.names, "last_event_time")


def stream_serve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each micro-batch into a serving table."""
    data = DataFolder(spark, data_dir)
    points = _replay_bronze(
        data, feeds.stream_serve_points, schemas.SERVING, deliveries=3
    )
    return points.drop("district_name")


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of valid events."""
    schema = StructType([schemas.BRONZE[name] for name in schemas.EVENT_COLUMNS])
    return _replay_bronze(DataFolder(spark, data_dir), feeds.stream_deduplicate, schema)


def stream_site_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each speed reading above 50 inside a saved site."""
    data = DataFolder(spark, data_dir)
    schema = StructType([schemas.SITE["site_id"], *schemas.POINT])
    return _replay_bronze(
        data, feeds.stream_site_alerts, schema, inputs=(data.table("search_sites"),)
    )


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vehicle's last known position."""
    positions = _replay(DataFolder(spark, data_dir), summaries.stream_latest_positions)
    return totals.POSITIONS.read(spark, positions).select(*schemas.POINT_COLUMNS)


def stream_window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per 15-minute window, counting late-arriving rows separately."""
    window_kpis = _replay(
        DataFolder(spark, data_dir),
        summaries.stream_window_kpis,
        helpers=("sightings",),
    )
    return totals.WINDOW_KPIS.read(spark, window_kpis).drop(
        "speed_sum", "speed_count", "event_date"
    )


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and fares per zone over a one-hour sliding window."""
    demand = _replay(DataFolder(spark, data_dir), summaries.stream_zone_demand)
    return totals.ZONE_DEMAND.read(spark, demand).drop("event_date")


def stream_vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's trips into shifts, splitting on gaps of more than two hours."""
    shifts = _replay(DataFolder(spark, data_dir), summaries.stream_vehicle_shifts)
    return totals.SHIFTS.read(spark, shifts).drop("gap_seconds")
