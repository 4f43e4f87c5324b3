"""Publishing device log exports to the vehicle topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.encode import message_json
from fleetlens.sinks.kafka import Topic, publish
from fleetlens.sinks.quarantine import write_quarantine
from fleetlens.sources import csv_exports


def publishable_messages(lines: DataFrame, clock: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Messages for the data lines before each file's first bad line, and the failed files.

    Returns ``(messages, failed)``: ``messages`` has ``file_name, line_no, value`` (the
    JSON text), ``failed`` has ``file_name, first_bad_line, bad_lines``.  A file stops at
    its first bad line: earlier lines go out, that line and the rest do not.
    """
    parsed = csv_exports.parse_lines(lines)
    failed = csv_exports.refused_files(parsed)
    cut = failed.select("file_name", "first_bad_line")
    kept = parsed.join(cut, "file_name", "left").where(
        F.col("first_bad_line").isNull() | (F.col("line_no") < F.col("first_bad_line"))
    )
    messages = kept.select("file_name", "line_no", message_json(clock).alias("value"))
    return messages, failed


def publish_exports(lines: DataFrame, topic: Topic, clock: Column | None = None, report: str | None = None) -> DataFrame:
    """Publish each good line as one unkeyed JSON message stamped with its send time.

    Returns the published messages.  Exports that stop at a bad line are named in a new table at ``report``.
    """
    messages, failed = publishable_messages(lines, clock)
    write_quarantine(failed, report, "failed-exports", "errorifexists")
    publish(messages, topic)
    return messages
