"""Merging new statistics into existing keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sinks.keyed_table import KeyedTable, upsert


def region_stats_upsert(table: KeyedTable, new_stats: DataFrame) -> DataFrame:
    """New window rows replace the stored row of the same window entirely; others stay."""
    return upsert(table, new_stats)


def latest_window_rows(stats: DataFrame) -> DataFrame:
    """Per id, the full statistics row of its latest window (greatest start)."""
    cols = [c for c in stats.columns if c != "id"]
    latest = stats.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("start")).alias("__r"))
    return latest.select("id", *[F.col(f"__r.{c}").alias(c) for c in cols])


def vehicle_stats_upsert(table: KeyedTable, new_stats: DataFrame) -> DataFrame:
    """Each id with new rows gets the row of its latest new window; other ids stay."""
    return upsert(table, latest_window_rows(new_stats))
