"""Ingestion of trip files and the event topic into the bronze layer."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata import schemas
from tripstrata.jobs import chain, trips
from tripstrata.operators import drift, quality
from tripstrata.operators.events import parse_events
from tripstrata.operators.trips import profile_columns
from tripstrata.plans.data_folder import DataFolder
from tripstrata.sources.csv_files import read_csv, split_trip_lines
from tripstrata.sources.tables import append_layer, read_layer, read_or_empty
from tripstrata.sources.topics import ArchivedTopic, FolderTopic
from tripstrata.streaming import ingest
from tripstrata.streaming.runner import AVAILABLE_NOW_TRIGGER

INGEST_CUTOFF_TIME = datetime(2025, 4, 4, tzinfo=UTC)


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the trip file."""
    return profile_columns(
        trips.scan_trips(spark, DataFolder(spark, data_dir).table("trip_records"))
    )


def convert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full trip file to CSV and read it back."""
    data = DataFolder(spark, data_dir)
    output_dir = data.workspace("convert").folder("trips")
    trips.convert_trips(spark, data.table("trip_records"), output_dir)
    return read_csv(spark, output_dir, schemas.TRIP_RECORD)


def head_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 50,000 trips in file order to CSV and read them back."""
    data = DataFolder(spark, data_dir)
    output_dir = data.workspace("extract").folder("trips")
    trips.head_trips(spark, data.table("trip_records"), output_dir)
    return read_csv(spark, output_dir, schemas.TRIP_RECORD)


def publish_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending trips as JSON events and read them back from the topic."""
    data = DataFolder(spark, data_dir)
    topic = FolderTopic(data.workspace("publish").folder("topic"))
    trips.publish_records(split_trip_lines(data.read("trip_csv")), topic)
    return parse_events(topic.read(spark))


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire topic into bronze and return the resulting table."""
    data = DataFolder(spark, data_dir)
    lake = data.workspace("ingest")
    topic = ArchivedTopic(data.table("gps_raw"))
    bronze = lake.table("bronze")
    query = ingest.ingest_bronze(
        spark, topic, bronze, lake.folder("progress"), AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    return read_or_empty(spark, bronze, schemas.BRONZE)


def resume_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into bronze in three runs (initial, resumed, no new data) and tag each row with its run number."""
    data = DataFolder(spark, data_dir)
    lake = data.workspace("resume")
    topic = ArchivedTopic(lake.table("topic"))
    bronze = lake.table("bronze")

    def run_ingestion() -> DataFrame:
        query = ingest.ingest_bronze(
            spark, topic, bronze, lake.folder("progress"), AVAILABLE_NOW_TRIGGER
        )
        query.awaitTermination()
        return read_or_empty(spark, bronze, schemas.BRONZE)

    messages = data.read("gps_raw")
    is_before_cutoff = F.col("broker_time") < INGEST_CUTOFF_TIME
    append_layer(messages.filter(is_before_cutoff), topic.table)
    first_run_end_micros = (
        run_ingestion().agg(F.unix_micros(F.max("ingestion_time"))).first()[0] or 0
    )
    append_layer(messages.filter(~is_before_cutoff), topic.table)
    run_ingestion()
    bronze_events = run_ingestion()
    ingest.check_bronze(spark, topic, bronze)
    run_no = F.when(
        F.unix_micros("ingestion_time") <= first_run_end_micros, 1
    ).otherwise(2)
    return bronze_events.select(run_no.alias("run_no"), *schemas.EVENT_COLUMNS)


def backfill_bronze_from_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a bronze table directly from the trip file."""
    data = DataFolder(spark, data_dir)
    bronze = data.workspace("backfill").table("bronze")
    trips.backfill_bronze(spark, data.table("trip_records"), bronze)
    return read_layer(spark, bronze, schemas.BRONZE)


def audit_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, malformed messages and duplicate payloads per topic partition."""
    return quality.audit_topic(DataFolder(spark, data_dir).read("gps_raw"))


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload keys and value types seen in the topic each day, flagging new ones."""
    return drift.topic_schema_drift(DataFolder(spark, data_dir).read("gps_raw"))


def trips_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all trips through the full pipeline and reconcile gold with the serving table per vehicle."""
    data = DataFolder(spark, data_dir)
    lake = data.workspace("chain")
    chain.run_chain(spark, data.table("trip_records"), lake)
    return chain.reconcile_gold_with_serving(spark, lake)
