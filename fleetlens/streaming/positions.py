"""A live table of where each unit was last seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.decode import decode_lenient
from fleetlens.operators.movement import POSITION_COLUMNS, POSITION_ORDER, positions
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sinks.store import ResultStore, newest_per_key
from fleetlens.sources.topic import topic_records
from fleetlens.streaming.common import StreamSettings, start, store_writer

TYPES = {"id": T.StringType(), "reading_time": T.TimestampType(), "ingest_ts": T.TimestampType(), "partition": T.IntegerType(), "offset": T.LongType()}
LIVE_POSITIONS = T.StructType([T.StructField(c, TYPES.get(c, T.DoubleType())) for c in POSITION_COLUMNS])


def positions_table(spark: SparkSession, path: str, base: str | None = None) -> KeyedTable:
    """Keyed on the unit; a row gives way only to a later reading, whenever either was written."""
    return KeyedTable(spark, path, LIVE_POSITIONS, ("id",), POSITION_ORDER, base, order_first=True)


def live_positions_stream(envelope: DataFrame, table: ResultStore, settings: StreamSettings) -> StreamingQuery:
    """Upsert each unit's latest position into ``table``.

    A late, replayed or repeated record loses against the row that is already there, so the stream keeps no
    state beside its checkpoint.
    """
    rows = positions(decode_lenient(topic_records(envelope)))
    return start(rows, "append", store_writer([table], settings, lambda batch: newest_per_key(batch, ("id",), POSITION_ORDER)), settings)
