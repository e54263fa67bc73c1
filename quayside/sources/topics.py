"""Kafka source and sink for the event topic, mirroring `Table.read_stream` and `Table.append`."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Name and partition count of the platform's event topic.
EVENT_TOPIC = "raw.erp.events"
TOPIC_PARTITIONS = 3
# Producer settings: require acks from all in-sync replicas, retry, and linger briefly to batch.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "10"}
# Consumer settings: start at the earliest offset and process a backlog in bounded micro-batches.
CONSUMER_OPTIONS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "100000000"}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to message rows."""
    return records_df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("received_at"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert message rows to Kafka records. The key routes an entity's events to one partition."""
    return messages_df.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str = EVENT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, spark: SparkSession, **options: Any) -> DataFrame:
        """Read the topic as a stream of messages, starting from the earliest offset."""
        reader_options = {
            "subscribe": self.name,
            **CONSUMER_OPTIONS,
            **self._connection(),
            **options,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**reader_options).load()
        )

    def append(self, messages_df: DataFrame) -> int:
        """Publish messages with at-least-once delivery and return the message count."""
        observation = Observation()
        records_df = to_kafka_records(messages_df).observe(
            observation, F.count("*").alias("rows")
        )
        writer_options = {"topic": self.name, **PRODUCER_OPTIONS, **self._connection()}
        records_df.write.format("kafka").options(**writer_options).mode("append").save()
        return observation.get.get("rows", 0)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}
