"""Busiest locations: per-window cell counts and the top pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import snap_half_up
from fleetlens.operators.filters import DEFAULT_MAX_SPEED, speed_cap
from fleetlens.operators.windows import flatten_window, tumbling

TOP_PAIRS = 5
CELL_DECIMALS = 3


def location_counts(
    readings: DataFrame,
    time_col: str | Column = "ingest_ts",
    window: str = "10 seconds",
    decimals: int = CELL_DECIMALS,
    max_speed: float = DEFAULT_MAX_SPEED,
) -> DataFrame:
    """Capped readings per (window struct, cell); ``freq`` counts non-null latitudes."""
    capped = speed_cap(readings, max_speed)
    cells = capped.select(
        F.col(time_col) if isinstance(time_col, str) else time_col.alias("__t"),
        snap_half_up(F.col("latitude"), decimals).alias("latitude"),
        snap_half_up(F.col("longitude"), decimals).alias("longitude"),
    )
    t = time_col if isinstance(time_col, str) else "__t"
    return cells.groupBy(tumbling(t, window).alias("window"), "latitude", "longitude").agg(
        F.count("latitude").alias("freq")
    )


def location_freq(
    readings: DataFrame,
    time_col: str | Column = "ingest_ts",
    window: str = "10 seconds",
    decimals: int = CELL_DECIMALS,
    max_speed: float = DEFAULT_MAX_SPEED,
) -> DataFrame:
    """``start, end, latitude, longitude, freq`` per window and rounded cell."""
    counts = location_counts(readings, time_col, window, decimals, max_speed)
    return counts.select(*flatten_window(), "latitude", "longitude", "freq")


def pair_order() -> list[Column]:
    """Ranking of (window, cell) pairs: freq descending, then start, latitude, longitude."""
    return [
        F.col("freq").desc(),
        F.col("start").asc_nulls_first(),
        F.col("latitude").asc_nulls_first(),
        F.col("longitude").asc_nulls_first(),
    ]


def top_locations(freq: DataFrame, n: int = TOP_PAIRS) -> DataFrame:
    """The ``n`` busiest (window, cell) pairs across all windows together.

    Planned as a take-ordered: every task keeps its own top ``n`` and only those reach
    the final merge.
    """
    return freq.orderBy(*pair_order()).limit(n).select("start", "end", "latitude", "longitude", "freq")


def top_locations_per_window(freq: DataFrame, n: int = TOP_PAIRS) -> DataFrame:
    """Each window's ``n`` busiest cells, ranked 1..n (freq desc, latitude, longitude asc)."""
    order = Window.partitionBy("start", "end").orderBy(
        F.col("freq").desc(), F.col("latitude").asc_nulls_first(), F.col("longitude").asc_nulls_first()
    )
    ranked = freq.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= n).select("start", "end", "rank", "latitude", "longitude", "freq")


def top_of_window_tops(window_tops: DataFrame, n: int = TOP_PAIRS) -> DataFrame:
    """The overall top ``n`` from a table of per-window tops (same answer as :func:`top_locations`)."""
    return top_locations(window_tops.select("start", "end", "latitude", "longitude", "freq"), n)
