"""Streaming ingestion from the event topic into bronze and silver."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripstrata import schemas
from tripstrata.operators.events import parse_events, to_bronze
from tripstrata.operators.layers import get_rejected_events, filter_valid_events
from tripstrata.sources.loads import append_idempotent
from tripstrata.sources.tables import Table, append_stream, read_or_empty
from tripstrata.sources.topics import Topic
from tripstrata.sources.workspace import cached
from tripstrata.streaming.runner import Trigger, start_foreach_batch

log = logging.getLogger(__name__)


def ingest_bronze(
    spark: SparkSession,
    topic: Topic,
    bronze: Table,
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Append one bronze row per message, including late, duplicate and malformed messages.

    When restarted with the same checkpoint, the stream resumes where it stopped.
    """
    return append_stream(
        to_bronze(parse_events(topic.stream(spark))), bronze, checkpoint, trigger
    )


def check_bronze(spark: SparkSession, topic: Topic, bronze: Table) -> int:
    """Check that a caught-up bronze table has as many rows as the topic has messages."""
    bronze_count = read_or_empty(spark, bronze, schemas.BRONZE).count()
    topic_count = topic.read(spark).count()
    if bronze_count != topic_count:
        raise RuntimeError(
            f"The topic has {topic_count} messages, but bronze has {bronze_count} rows."
        )
    log.info("Bronze holds all %d messages", bronze_count)
    return bronze_count


def stream_silver(
    spark: SparkSession,
    topic: Topic,
    silver: Table,
    quarantine: Table,
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Append valid events to silver, and quarantine rejected messages with their offset and raw payload."""
    envelope_cols = schemas.MESSAGE.names

    def write_batch(events: DataFrame, load_id: str) -> None:
        with cached(events):
            append_idempotent(
                filter_valid_events(events).drop(*envelope_cols), silver, load_id
            )
            rejected = get_rejected_events(events).select(
                *envelope_cols, "failed_rules", "ingestion_time"
            )
            append_idempotent(rejected, quarantine, load_id)

    events = to_bronze(
        parse_events(topic.stream(spark), keep=envelope_cols), keep=envelope_cols
    )
    return start_foreach_batch(events, write_batch, checkpoint, trigger)
