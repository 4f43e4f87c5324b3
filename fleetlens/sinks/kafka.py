"""Publishing messages to the vehicle topic."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Topic:
    """Where messages go: a Spark data source by format and options, Kafka in production."""

    format: str = "kafka"
    options: dict[str, str] = field(default_factory=dict)


def kafka_topic(bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> Topic:
    """A topic of a Kafka cluster (needs the Spark Kafka connector)."""
    return Topic("kafka", {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic} | (options or {}))


def kafka_frame(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """The shape a Kafka sink takes: a null key (unkeyed messages) and the value bytes."""
    return messages.select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.col(value_col), "UTF-8").alias("value")
    )


def publish(messages: DataFrame, topic: Topic) -> None:
    """Write message texts to ``topic`` without a key.

    ``messages`` has ``file_name, line_no, value``.  Each file is sent by one task, so that its lines go out
    in order.
    """
    ordered = messages.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    kafka_frame(ordered).write.format(topic.format).options(**topic.options).mode("append").save()
