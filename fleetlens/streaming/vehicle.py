"""Per-vehicle statistics and top cells as streams (the vehicle consumer)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import vehicle
from fleetlens.operators.windows import flatten_window
from fleetlens.schema import VEHICLE_STATS, VEHICLE_TOP_TEXT
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sinks.store import ResultStore
from fleetlens.sources.topic import topic_records
from fleetlens.functions.decode import decode_strict, strict_flagged
from fleetlens.streaming.common import (
    StreamSettings,
    start,
    store_writer,
    watermarked_strict_stream,
)
from fleetlens.streaming.merged import merged_stream, unit_speeds, vehicle_speeds

VEHICLE_TABLE_SCHEMA = T.StructType(
    [f for f in VEHICLE_STATS.fields if f.name == "id"] + [f for f in VEHICLE_STATS.fields if f.name != "id"]
)
TEXT_SET_SCHEMA = T.StructType([T.StructField("latitude_longitude_count", T.StringType())])


def emitted_stats_table(spark, path: str) -> KeyedTable:
    """Every emitted (window, id) statistics row."""
    return KeyedTable(spark, path, VEHICLE_STATS, ("start", "end", "id"))


def vehicle_table(spark, path: str) -> KeyedTable:
    """The per-vehicle table keyed on id: the row of the latest window (greatest start) wins."""
    return KeyedTable(spark, path, VEHICLE_TABLE_SCHEMA, ("id",), order_by=("start",))


def emitted_text_table(spark, path: str) -> KeyedTable:
    return KeyedTable(spark, path, VEHICLE_TOP_TEXT, ("start", "end", "id"))


def text_set_table(spark, path: str) -> KeyedTable:
    """The one-column table of top-cell texts, keyed on the text: equal texts collapse."""
    return KeyedTable(spark, path, TEXT_SET_SCHEMA, ("latitude_longitude_count",))


def vehicle_speed_stream(
    envelope: DataFrame,
    emitted: ResultStore,
    per_vehicle: ResultStore,
    settings: StreamSettings,
    delay: str = "3 minutes",
    window: str = "10 seconds",
) -> StreamingQuery:
    """Per-vehicle statistics, each (window, id) emitted once when its window closes.

    A window closes when the largest record time seen passes its end by ``delay``;
    its state is then freed.  Output mode ``append``; rows go to ``emitted`` and to the
    per-vehicle table (latest window per id).
    """
    stats = vehicle.vehicle_speed_windows(watermarked_strict_stream(envelope, delay), window=window)
    rows = stats.select(*flatten_window(), *vehicle.VEHICLE_COLUMNS[2:])
    return start(rows, "append", store_writer([emitted, per_vehicle], settings), settings)


def vehicle_speed_update_stream(
    envelope: DataFrame,
    table: ResultStore,
    settings: StreamSettings,
    replayed: bool = True,
) -> StreamingQuery:
    """Live per-vehicle statistics: each batch re-emits the (window, id) rows it changed,
    late records included (no watermark on the windows), upserted on start, end, id."""
    if replayed:
        return merged_stream(envelope, [vehicle_speeds(envelope.sparkSession, table, settings)], settings, unit_speeds)
    stats = vehicle.vehicle_speed_windows(decode_strict(topic_records(envelope)))
    rows = stats.select(*flatten_window(), *vehicle.VEHICLE_COLUMNS[2:])
    return start(rows, "update", store_writer([table], settings), settings)


def _top_texts(n: int) -> Callable[[DataFrame], DataFrame]:
    """Ranks the cell counts of closed windows; a window's counts all arrive in one batch."""
    return lambda counts: vehicle.render_ranked(vehicle.rank_vehicle_cells(counts, n))


def vehicle_top_locations_stream(
    envelope: DataFrame,
    emitted: ResultStore,
    texts: ResultStore,
    settings: StreamSettings,
    delay: str = "3 minutes",
    window: str = "30 seconds",
    n: int = vehicle.TOP_CELLS,
) -> StreamingQuery:
    """Each vehicle's top ``n`` cells per window, emitted once per closed window as text.

    Counts per (window, id, cell) leave the state in ``append`` mode when their window closes; the
    batch that receives them keeps the first ``n`` cells of each (window, id) by (-freq, latitude,
    longitude).  Texts go to the emitted table and to the one-column text set.
    """
    readings = watermarked_strict_stream(envelope, delay)
    counts = vehicle.vehicle_cell_freq(readings, window=window)
    return start(counts, "append", store_writer([emitted, texts], settings, _top_texts(n)), settings)


def arrival_time() -> Column:
    """The worker's wall clock at arrival (fixed per micro-batch in Spark)."""
    return F.current_timestamp()


def processing_time_streams(
    envelope: DataFrame,
    stats_table: ResultStore,
    text_table: ResultStore,
    stats_settings: StreamSettings,
    text_settings: StreamSettings,
    n: int = vehicle.TOP_CELLS,
    delay: str = "1 minute",
) -> list[StreamingQuery]:
    """The vehicle analyses windowed on arrival time instead of record time.

    Each record is stamped with the wall clock when its micro-batch runs, so a window
    holds what arrived in it; use a trigger much shorter than the window.  Arrival time
    only moves forward; a watermark ``delay`` on it frees each window's state once the
    clock passes its end by the delay, and copies of a record arriving within the delay
    count once.  Statistics run in ``update`` mode (every batch upserts the windows it
    touched, so a window is visible while it is open); top cells run in ``append`` mode,
    one text per closed window.
    """
    timed = topic_records(envelope).withColumn("arrival_ts", arrival_time()).withWatermark("arrival_ts", delay)
    flagged = strict_flagged(timed, flag="__ok").dropDuplicatesWithinWatermark(["partition", "offset"])
    stamped = flagged.where(F.col("__ok")).drop("__ok")
    stats = vehicle.vehicle_speed_windows(stamped, time_col="arrival_ts")
    stats_rows = stats.select(*flatten_window(), *vehicle.VEHICLE_COLUMNS[2:])
    counts = vehicle.vehicle_cell_freq(stamped, time_col="arrival_ts")
    return [
        start(stats_rows, "update", store_writer([stats_table], stats_settings), stats_settings),
        start(counts, "append", store_writer([text_table], text_settings, _top_texts(n)), text_settings),
    ]
