"""Pieces shared by the stream jobs: decoding a record stream, bounded runs, progress."""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.decode import decode_lenient, strict_flagged
from fleetlens.schema import TOPIC_ENVELOPE
from fleetlens.sinks.console import show_batch
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sinks.store import ResultStore
from fleetlens.sources.topic import topic_records

# Record time of the end-of-input marker: far beyond any real reading.
END_MARKER_TIME = dt.datetime(9999, 1, 1)


@dataclass(frozen=True)
class StreamSettings:
    """Where a stream keeps its checkpoint, and how it is triggered."""

    checkpoint: str
    trigger: dict | None = None  # e.g. {"availableNow": True} or {"processingTime": "1 second"}
    query_name: str | None = None
    show: bool = False
    compact_every: int | None = None  # compact the result tables after every N batches

    def after_write(self, stores: list[ResultStore], batch_id: int) -> None:
        """Compact the keyed tables among ``stores`` up to ``batch_id`` when a compaction is due."""
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            for store in stores:
                if isinstance(store, KeyedTable):
                    store.compact(batch_id)


def store_writer(
    stores: list[ResultStore], settings: StreamSettings, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> Callable[[DataFrame, int], None]:
    """Writes each prepared batch to all ``stores``, and shows it if the settings say so."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch)
        several = settings.show or len(stores) > 1
        if several:
            batch = batch.persist()
        if settings.show:
            show_batch(batch, batch_id)
        for store in stores:
            store.write(batch, batch_id)
        if several:
            batch.unpersist()
        settings.after_write(stores, batch_id)

    return on_batch


def watermarked_strict_stream(envelope: DataFrame, delay: str) -> DataFrame:
    """Strict readings with a watermark ``delay`` on ``ingest_ts``.

    Every record moves event time forward, also one the decoder drops: messages are
    decoded and flagged, copies of a record collapsed within the watermark, and only
    then are unflagged messages dropped.  Filters are not moved below the
    de-duplication, so none of them runs before the watermark sees the record.
    """
    timed = topic_records(envelope).withWatermark("ingest_ts", delay)
    flagged = strict_flagged(timed, flag="__ok").dropDuplicatesWithinWatermark(["partition", "offset"])
    return flagged.where(F.col("__ok")).drop("__ok")


def watermarked_lenient_stream(envelope: DataFrame, delay: str) -> DataFrame:
    """Lenient readings with a watermark ``delay`` on ``ingest_ts``.

    Decoding keeps every record and the de-duplication stops later filters (speed cap,
    box) from moving below the watermark, so every record moves event time forward.
    """
    timed = topic_records(envelope).withWatermark("ingest_ts", delay)
    return decode_lenient(timed).dropDuplicatesWithinWatermark(["partition", "offset"])


def start(
    result: DataFrame,
    output_mode: str,
    on_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Start ``result`` with a checkpoint, handing each micro-batch to ``on_batch``."""
    writer = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", settings.checkpoint)
        .foreachBatch(on_batch)
    )
    if settings.query_name:
        writer = writer.queryName(settings.query_name)
    if settings.trigger:
        writer = writer.trigger(**settings.trigger)
    return writer.start()


def end_marker(spark: SparkSession, sequence: int = 0) -> DataFrame:
    """One topic-shaped record with no value and a far-future record time.

    Appended after the last record of a bounded replay, it moves every watermark past
    all real windows.  A watermark takes effect in the batch after the one that raised
    it, so deliver two markers (``sequence`` 0 and 1) in successive triggers; the second
    batch then emits every window still open.  Decoders drop markers (their value is
    null), so they add nothing to any result.
    """
    row = (None, None, "end-of-input", -1, -1 - sequence, END_MARKER_TIME, 0)
    return spark.createDataFrame([row], TOPIC_ENVELOPE)


def _progress_dict(progress) -> dict:
    if isinstance(progress, dict):
        return progress
    return json.loads(progress.json)


def rows_dropped_by_watermark(query: StreamingQuery) -> list[dict]:
    """Per batch and stateful operator, the input rows ignored as later than the watermark."""
    out = []
    for progress in query.recentProgress:
        data = _progress_dict(progress)
        for i, op in enumerate(data.get("stateOperators", [])):
            out.append(
                {
                    "query": query.name or str(query.id),
                    "batch_id": int(data["batchId"]),
                    "operator": f"{i}:{op.get('operatorName', '')}",
                    "rows_dropped": int(op.get("numRowsDroppedByWatermark", 0)),
                }
            )
    return out


def dropped_rows_report(spark: SparkSession, queries: list[StreamingQuery]) -> DataFrame:
    """Records each query ignored as later than its watermark, summed per query and
    stateful operator over the progress Spark keeps (``numRowsDroppedByWatermark``)."""
    rows = [r for q in queries for r in rows_dropped_by_watermark(q)]
    schema = "query string, batch_id long, operator string, rows_dropped long"
    return spark.createDataFrame(rows, schema).groupBy("query", "operator").agg(
        F.sum("rows_dropped").alias("rows_dropped"), F.count(F.lit(1)).alias("batches")
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has ended; as soon as one fails, stop the others and raise its error."""
    while True:
        failed = [q for q in queries if q.exception() is not None]
        if failed:
            for q in queries:
                if q.isActive:
                    q.stop()
            raise RuntimeError(f"stream {failed[0].name or failed[0].id} failed: {failed[0].exception()}")
        if not any(q.isActive for q in queries):
            return
        time.sleep(0.5)
