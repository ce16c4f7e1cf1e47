"""Event topics. Messages are read as rows of ``schemas.MESSAGE`` and published without a key."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripstrata import schemas
from tripstrata.sources.tables import (
    Table,
    file_stream_reader,
    read_layer,
    stream_layer,
)


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest unless resuming from a checkpoint."""


class WritableTopic(Topic, Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Publish one message per ``payload``, blocking until all are written."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package; Spark raises an error if it is missing.

    Spark's Kafka sink has at-least-once semantics: a retried task resends its messages.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        kafka_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }
        return (
            reader.format("kafka")
            .load(**kafka_options)
            .selectExpr(
                "offset AS topic_offset",
                "CAST(partition AS BIGINT) AS topic_partition",
                "timestamp AS broker_time",
                "value AS payload",
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream)

    def publish(self, messages: DataFrame) -> None:
        kafka_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select(F.col("payload").alias("value")).write.format("kafka").save(
            **kafka_options
        )


@dataclass(frozen=True)
class FolderTopic:
    """A directory of text files with one message per line. It has no partitions or offsets."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.options(lineSep="\n", **self.options)
            .text(self.path)
            .selectExpr(
                "CAST(NULL AS BIGINT) AS topic_offset",
                "CAST(NULL AS BIGINT) AS topic_partition",
                "_metadata.file_modification_time AS broker_time",
                "CAST(value AS BINARY) AS payload",
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(file_stream_reader(spark))

    def publish(self, messages: DataFrame) -> None:
        messages.select(F.col("payload").cast("string")).write.mode("append").text(
            self.path
        )


@dataclass(frozen=True)
class ArchivedTopic:
    """A table that holds a topic's messages together with their partitions and offsets."""

    table: Table
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.table, schemas.MESSAGE)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_layer(spark, self.table, schemas.MESSAGE, self.options)
