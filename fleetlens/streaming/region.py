"""Area speed statistics and busiest locations as streams (the region consumer)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.decode import decode_lenient
from fleetlens.functions.geo import Box
from fleetlens.operators import locations, region
from fleetlens.operators.windows import flatten_window
from fleetlens.schema import REGION_STATS, TOP_LOCATIONS
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sinks.store import ResultStore, newest_per_key
from fleetlens.sources.topic import topic_records
from fleetlens.streaming.common import (
    StreamSettings,
    start,
    store_writer,
    watermarked_lenient_stream,
)
from fleetlens.streaming.merged import busiest_pairs, merged_stream, region_speeds

WINDOW_TOPS = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("rank", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("freq", T.LongType()),
    ]
)


def region_table(spark, path: str) -> KeyedTable:
    """The area speed table, keyed on the window."""
    return KeyedTable(spark, path, REGION_STATS, ("start", "end"))


def top_locations_table(spark, path: str) -> KeyedTable:
    """The busiest-locations table, keyed on window and cell; rows are never deleted."""
    return KeyedTable(spark, path, TOP_LOCATIONS, ("start", "end", "latitude", "longitude"))


def fullest_windows(stored: DataFrame) -> DataFrame:
    """The current row of each window in a store that keeps every row: counts only grow, so the fullest."""
    return newest_per_key(stored, ("start", "end"), ("count_speed",))


def region_speed_stream(
    envelope: DataFrame,
    box: Box,
    table: ResultStore,
    settings: StreamSettings,
    replayed: bool = True,
) -> StreamingQuery:
    """Per-window area statistics, each batch's changed windows upserted into ``table``.

    No watermark on the windows: a late record still updates its window, and the table
    keeps the newest figures per window.  Output mode ``update``.  A ``replayed`` topic may repeat
    records; it is merged batch by batch (:mod:`fleetlens.streaming.merged`).
    """
    if replayed:
        return merged_stream(envelope, [region_speeds(envelope.sparkSession, box, table, settings)], settings)
    stats = region.region_speed_windows(decode_lenient(topic_records(envelope)), box)
    changed = stats.select(*flatten_window(), "mean_speed", "min_speed", "max_speed", "count_speed")
    return start(changed, "update", store_writer([table], settings), settings)


def region_speed_watermarked(
    envelope: DataFrame, box: Box, table: ResultStore, settings: StreamSettings, delay: str = "2 minutes"
) -> StreamingQuery:
    """Area statistics with a watermark: windows older than ``delay`` are final, their state
    freed, and records arriving later than that are ignored (and counted by Spark)."""
    stats = region.region_speed_windows(watermarked_lenient_stream(envelope, delay), box)
    changed = stats.select(*flatten_window(), "mean_speed", "min_speed", "max_speed", "count_speed")
    return start(changed, "update", store_writer([table], settings), settings)


def top_locations_stream(
    envelope: DataFrame,
    table: ResultStore,
    settings: StreamSettings,
    n: int = locations.TOP_PAIRS,
    replayed: bool = True,
) -> StreamingQuery:
    """The whole top ``n`` (window, cell) pairs since start, re-emitted after every batch.

    Output mode ``complete`` keeps every (window, cell) count; each snapshot is written to
    ``table`` as its own batch, so rows that leave the top are kept.  The state grows with
    the distinct (window, cell) pairs; :func:`top_locations_bounded_stream` bounds it.  A ``replayed`` topic may
    repeat records; it is merged batch by batch.
    """
    if replayed:
        return merged_stream(envelope, [busiest_pairs(envelope.sparkSession, table, settings, n)], settings)
    counts = locations.location_counts(decode_lenient(topic_records(envelope)))
    flat = counts.select(*flatten_window(), "latitude", "longitude", "freq")
    top = flat.orderBy(*locations.pair_order()).limit(n)
    return start(top, "complete", store_writer([table], settings), settings)


def latest_snapshot(table: KeyedTable) -> DataFrame:
    """The rows of the table's latest batch: the current top pairs."""
    rows = table.history()
    last = rows.agg(F.max("batch").alias("b"))
    return rows.join(last, rows["batch"] == last["b"], "left_semi").drop("batch")


def window_tops_table(spark, path: str) -> KeyedTable:
    """Each closed window's ranked top cells, keyed on window and rank."""
    return KeyedTable(spark, path, WINDOW_TOPS, ("start", "end", "rank"))


def top_locations_bounded_stream(
    envelope: DataFrame,
    table: ResultStore,
    settings: StreamSettings,
    delay: str = "3 minutes",
    n: int = locations.TOP_PAIRS,
) -> StreamingQuery:
    """Bounded-state busiest locations: each closed window's top ``n`` appended once.

    A window's cell counts leave the state in ``append`` mode when it closes, all in one batch,
    which ranks them and keeps the top ``n``.  The overall top ``n`` is read from the appended
    table with :func:`fleetlens.operators.locations.top_of_window_tops`.
    """
    readings = watermarked_lenient_stream(envelope, delay)
    freq = locations.location_freq(readings)
    return start(freq, "append", store_writer([table], settings, lambda b: locations.top_locations_per_window(b, n)), settings)
