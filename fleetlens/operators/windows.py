"""Time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tumbling(time_col: str | Column, size: str, slide: str | None = None) -> Column:
    """Epoch-aligned half-open ``[start, end)`` buckets; ``slide`` defaults to ``size``."""
    return F.window(time_col, size, slide or size)


def flatten_window(window_col: str = "window") -> list[Column]:
    """The ``start`` and ``end`` columns of a window struct."""
    return [F.col(f"{window_col}.start").alias("start"), F.col(f"{window_col}.end").alias("end")]


def device_time(text: Column) -> Column:
    """A reading's own time from its ``yyyy-MM-dd HH:mm:ss`` text, read as UTC.

    Text that does not match the pattern exactly (or names no real instant) gives null.
    """
    exact = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(exact, parsed)
