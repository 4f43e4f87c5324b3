"""Encoding readings as topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.schema import READING_FIELDS


def send_stamp(clock: Column | None = None) -> Column:
    """Whole epoch seconds of ``clock`` (default: the query's current time)."""
    return F.unix_seconds(clock if clock is not None else F.current_timestamp())


def message_json(clock: Column | None = None) -> Column:
    """One JSON object per reading: the ten fields (texts as strings, numbers as numbers) and ts."""
    fields = [F.col(name) for name in READING_FIELDS] + [send_stamp(clock).alias("ts")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def json_encode(readings: DataFrame, clock: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings as message texts in column ``value``, beside the ``keep`` columns."""
    return readings.select(*keep, message_json(clock).alias("value"))
