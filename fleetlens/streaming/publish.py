"""Publishing CSV exports to the vehicle topic as they arrive in a watched folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.plans.publish import publishable_messages
from fleetlens.sinks.kafka import Topic, publish
from fleetlens.sinks.store import ResultStore
from fleetlens.sources import csv_exports
from fleetlens.streaming.common import StreamSettings, start
from fleetlens.streaming.csv_folder import export_file_stream


def topic_sender(topic: Topic, report: ResultStore):
    """A sender writing each batch's messages to ``topic`` and its failed exports to ``report``."""

    def send(messages: DataFrame, failed: DataFrame, batch_id: int) -> None:
        publish(messages, topic)
        report.write(failed, batch_id)

    return send


def publish_stream(
    spark: SparkSession,
    folder: str,
    send: Callable[[DataFrame, DataFrame, int], None],
    settings: StreamSettings,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Each arriving export becomes one JSON message per data line, stamped with the time
    its micro-batch runs; a file stops at its first bad line and is reported as failed.

    ``send(messages, failed, batch_id)`` delivers a batch (:func:`topic_sender`, or any
    writer).  The file source's checkpoint makes each file go out once across restarts;
    a replayed batch resends its messages, so the topic sees at-least-once delivery.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = csv_exports.lines_of_text_files(batch).persist()
        messages, failed = publishable_messages(lines, F.current_timestamp())
        send(messages, failed, batch_id)
        lines.unpersist()

    return start(export_file_stream(spark, folder, max_files_per_trigger), "append", on_batch, settings)
