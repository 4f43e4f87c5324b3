"""Keeping the live topic as an archive by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schema import RECORD_KEY
from fleetlens.sinks.day_archive import DayArchive
from fleetlens.streaming.common import StreamSettings, start
from fleetlens.streaming.merged import SeenOffsets


def topic_archive_stream(envelope: DataFrame, archive: DayArchive, settings: StreamSettings) -> StreamingQuery:
    """Add every record of the topic to ``archive`` once, however often and whenever it arrives.

    Ranges of offsets tell which records are known, so what is remembered grows with the gaps in them.
    """
    seen = SeenOffsets(archive.spark, f"{settings.checkpoint}/archived")

    def on_batch(batch: DataFrame, number: int) -> None:
        records = batch.dropDuplicates(list(RECORD_KEY)).persist()
        archive.write(seen.new(records, number), number)
        seen.add(records, number)
        records.unpersist()

    return start(envelope, "append", on_batch, settings)
