"""End-to-end pipeline from a trip file to the gold and serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.jobs.layers import build_gold, build_silver
from tripstrata.jobs.serving import serve_points
from tripstrata.jobs.trips import convert_trips, publish_records
from tripstrata.sources.csv_files import read_csv
from tripstrata.sources.tables import Lake, Table, read_layer
from tripstrata.sources.topics import FolderTopic, WritableTopic
from tripstrata.streaming.ingest import ingest_bronze
from tripstrata.streaming.runner import AVAILABLE_NOW_TRIGGER


def run_chain(
    spark: SparkSession,
    trip_file: Table,
    lake: Lake,
    topic: WritableTopic | None = None,
) -> None:
    """Convert, publish, ingest, validate, aggregate and serve the trips in a file.

    If no topic is given, events are published to a directory-backed topic in the lake.
    """
    topic = topic or FolderTopic(lake.folder("topic"))
    bronze = lake.table("bronze")
    silver = lake.table("silver")
    convert_trips(spark, trip_file, lake.folder("csv"))
    # This job just wrote the CSV files, so skip the check for malformed quotes.
    publish_records(read_csv(spark, lake.folder("csv")), topic)
    ingest_bronze(
        spark, topic, bronze, lake.folder("progress"), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    build_silver(spark, bronze, silver)
    build_gold(spark, silver, lake.table("gold"))
    serve_points(spark, silver, lake.table("points"))


def reconcile_gold_with_serving(spark: SparkSession, lake: Lake) -> DataFrame:
    """Join gold to each vehicle's serving row count and latest event time for reconciliation."""
    serving_stats_df = (
        read_layer(spark, lake.table("points"), schemas.SERVING)
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("served_count"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    gold_df = read_layer(spark, lake.table("gold"), schemas.GOLD)
    return gold_df.join(serving_stats_df, "vehicle_id", "left").fillna(
        {"served_count": 0}
    )
