"""Message brokers backed by Kafka or by the file system.

Both brokers accept the output of ``messages.encode`` and return streaming DataFrames with the
``topic_messages`` schema.
"""

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playmeter.sources.files import Folder
from playmeter.sources.tables import TOPIC_MESSAGES


class Broker(Protocol):
    """Message broker with at-least-once delivery. Consumers must handle duplicates."""

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Publish messages to a topic."""

    def subscribe(self, topic: str) -> DataFrame:
        """Return a topic's messages as a streaming DataFrame."""


@dataclass(frozen=True)
class FolderBroker:
    """Broker that stores each topic as an append-only Parquet folder under ``root``."""

    spark: SparkSession
    root: str
    partitions: int = 8

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Publish messages atomically, hash-partitioned by key. Offsets increase but are not contiguous.

        Each batch is a subfolder named after the next offset, so publishing never scans existing messages.
        """
        topic_folder = self._folder(topic)
        staging_name = uuid.uuid4().hex
        observation = Observation()
        start_offset = int(topic_folder.last_name("[0-9]*") or 0)
        records = messages.withColumns(
            {
                "kafka_partition": F.pmod(F.hash("message_key"), self.partitions),
                "kafka_offset": F.monotonically_increasing_id() + start_offset,
            }
        )
        staging = self._folder("_drafts")
        records.observe(observation, F.max("kafka_offset").alias("last")).write.parquet(
            f"{staging.path}/{staging_name}"
        )
        if (last_offset := observation.get["last"]) is not None:
            staging.move(staging_name, topic_folder, f"{last_offset + 1:020d}")

    def subscribe(self, topic: str) -> DataFrame:
        """Return a topic's messages as a streaming DataFrame."""
        reader = self.spark.readStream.schema(TOPIC_MESSAGES.schema)
        return reader.parquet(self._folder(topic).path, recursiveFileLookup=True)

    def read(self, topic: str, header_ddl: str = "") -> DataFrame:
        """Batch-read a topic's messages, including the header columns declared in ``header_ddl``."""
        schema = ", ".join(filter(None, [TOPIC_MESSAGES.columns, header_ddl]))
        return self.spark.read.schema(schema).parquet(
            self._folder(topic).path, recursiveFileLookup=True
        )

    def _folder(self, topic: str) -> Folder:
        folder = Folder(self.spark, f"{self.root}/{topic}")
        folder.make()
        return folder


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    ``starting_offsets`` applies only to consumers without a checkpoint.
    """

    spark: SparkSession
    bootstrap_servers: str
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int = 50_000_000

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Publish messages and wait for all in-sync replicas to acknowledge them."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            "topic": topic,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def subscribe(self, topic: str) -> DataFrame:
        """Return a topic's messages as a streaming DataFrame."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": self.max_offsets_per_trigger,
            # Messages are keyed by title, so Kafka partitions can be heavily skewed.
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert encoded messages to the schema expected by Spark's Kafka sink."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.encode(F.col(name).cast("string"), "UTF-8").alias("value"),
        )
        for name in messages.columns
        if name not in TOPIC_MESSAGES.schema.names
    ]
    return messages.select("message_key", "message_value", F.array(*headers)).toDF(
        "key", "value", "headers"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``topic_messages`` schema."""
    return records.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
        F.col("timestamp").alias("published_at"),
    )
