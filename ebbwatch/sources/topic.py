"""The event topic, backed by Kafka or by a Parquet directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.times import timestamp_literal
from ebbwatch.operators.ordering import ROW_INDEX_BITS
from ebbwatch.schema import MESSAGE_SCHEMA
from ebbwatch.sources.parquet_table import ParquetTable

_MESSAGES_PER_CORE = 250_000
_FOLDER_PARTITIONS = 2**16


class Topic(ABC):
    """A partitioned log of text messages."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream topic_partition, topic_offset, appended_at and payload from the earliest offset."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Send the `payload` of each row as one unkeyed UTF-8 message."""


class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def stream(self) -> DataFrame:
        max_offsets = self.spark.sparkContext.defaultParallelism * _MESSAGES_PER_CORE
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": max_offsets,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**options | self.options)
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        messages.selectExpr("payload AS value").write.format("kafka").options(
            topic=self.name, **self.options
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.selectExpr(
        "CAST(partition AS BIGINT) AS topic_partition",
        "offset AS topic_offset",
        "timestamp AS appended_at",
        "CAST(value AS STRING) AS payload",
    )


class FolderTopic(Topic):
    """A topic stored as Parquet files, for replays and for deployments without a broker."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path)

    def stream(self) -> DataFrame:
        self.table.create(MESSAGE_SCHEMA)
        return self.table.stream()

    def publish(self, messages: DataFrame) -> None:
        """Append each task's messages to its own topic partition, at offsets above the current maximum."""
        last_offset = self.table.highest("topic_offset")
        task_id = f"shiftright(id, {ROW_INDEX_BITS})"
        row_index = f"id & {2**ROW_INDEX_BITS - 1}L"
        wrap_offset = f"shiftleft({task_id} DIV {_FOLDER_PARTITIONS}, {ROW_INDEX_BITS})"
        self.table.append(
            messages.selectExpr(
                "monotonically_increasing_id() AS id", "payload"
            ).selectExpr(
                f"{task_id} % {_FOLDER_PARTITIONS} AS topic_partition",
                f"{0 if last_offset is None else last_offset + 1}L + {wrap_offset} + ({row_index}) AS topic_offset",
                f"{timestamp_literal()} AS appended_at",
                "payload",
            )
        )
