"""Per-vehicle statistics and cells (the vehicle consumer's analyses)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import Box, cell_key, double_text, snap_half_ceiling
from fleetlens.functions.stats import speed_aggregates
from fleetlens.operators.filters import bbox_filter
from fleetlens.operators.windows import flatten_window, tumbling

VEHICLE_NAMES = {"mean": "mean_speed", "min": "min_speed", "max": "max_speed", "count": "count"}
VEHICLE_COLUMNS = ("start", "end", "id", "min_speed", "max_speed", "mean_speed", "count")
TOP_CELLS = 3


def vehicle_speed_windows(
    readings: DataFrame,
    time_col: str | Column = "ingest_ts",
    window: str = "10 seconds",
    box: Box | None = None,
) -> DataFrame:
    """Speed statistics per (window struct, id); no cap, and no box unless one is given."""
    rows = bbox_filter(readings, box) if box is not None else readings
    return rows.groupBy(tumbling(time_col, window).alias("window"), "id").agg(
        *speed_aggregates(F.col("speed_kmh"), VEHICLE_NAMES)
    )


def vehicle_speed_stats(
    readings: DataFrame,
    time_col: str | Column = "ingest_ts",
    window: str = "10 seconds",
    box: Box | None = None,
) -> DataFrame:
    """Min, max, mean and count of speed per vehicle id (compared exactly) and window.

    The true maximum is reported even when every speed is negative.  A hot id (such as
    the factory-default id shared by many devices) is pre-aggregated in every task before
    the shuffle, so it never gathers raw rows in one place.
    """
    stats = vehicle_speed_windows(readings, time_col, window, box)
    return stats.select(*flatten_window(), *VEHICLE_COLUMNS[2:])


def with_half_ceiling_cell(readings: DataFrame) -> DataFrame:
    """Replace latitude / longitude by their two-decimal, ties-toward-+inf cell."""
    return readings.withColumn("latitude", snap_half_ceiling(F.col("latitude"))).withColumn(
        "longitude", snap_half_ceiling(F.col("longitude"))
    )


def cell_keys(readings: DataFrame) -> DataFrame:
    """``partition, offset, cell``: each reading's two-decimal cell as ``LAT LON`` text."""
    snapped = with_half_ceiling_cell(readings)
    return snapped.select("partition", "offset", cell_key(F.col("latitude"), F.col("longitude")).alias("cell"))


def vehicle_cell_counts(
    readings: DataFrame, time_col: str | Column = "ingest_ts", window: str = "30 seconds"
) -> DataFrame:
    """Readings per (window struct, id, two-decimal cell) as ``freq``."""
    snapped = with_half_ceiling_cell(readings)
    return snapped.groupBy(tumbling(time_col, window).alias("window"), "id", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("freq")
    )


def vehicle_cell_freq(
    readings: DataFrame, time_col: str | Column = "ingest_ts", window: str = "30 seconds"
) -> DataFrame:
    """``start, end, id, latitude, longitude, freq`` per vehicle, window and cell."""
    counts = vehicle_cell_counts(readings, time_col, window)
    return counts.select(*flatten_window(), "id", "latitude", "longitude", "freq")


def rank_vehicle_cells(cell_freq: DataFrame, n: int = TOP_CELLS) -> DataFrame:
    """Each (window, id)'s ``n`` busiest cells as ranked rows.

    Ties: freq descending, then latitude, then longitude ascending.  ``row_number`` with
    a bound is planned as a group limit that already trims each group to ``n`` rows in
    every task before the exchange.
    """
    order = Window.partitionBy("start", "end", "id").orderBy(
        F.col("freq").desc(), F.col("latitude").asc(), F.col("longitude").asc()
    )
    ranked = cell_freq.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= n).select(
        "start", "end", "id", "rank", "latitude", "longitude", "freq"
    )


def top_list_text(items: Column) -> Column:
    """Render an array of ``(latitude, longitude, freq)`` structs as ``[(LAT LON,FREQ), ...]``."""
    rendered = F.transform(
        items,
        lambda x: F.concat(
            F.lit("("),
            double_text(x["latitude"]),
            F.lit(" "),
            double_text(x["longitude"]),
            F.lit(","),
            x["freq"].cast("string"),
            F.lit(")"),
        ),
    )
    return F.concat(F.lit("["), F.array_join(rendered, ", "), F.lit("]"))


def render_ranked(ranked: DataFrame) -> DataFrame:
    """One text row per (window, id) from ranked cell rows (at most ``n`` per group)."""
    grouped = ranked.groupBy("start", "end", "id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "latitude", "longitude", "freq"))).alias("items")
    )
    return grouped.select("start", "end", "id", top_list_text(F.col("items")).alias("latitude_longitude_count"))


def vehicle_top_locations_text(
    readings: DataFrame, time_col: str | Column = "ingest_ts", window: str = "30 seconds", n: int = TOP_CELLS
) -> DataFrame:
    """Each vehicle's top ``n`` cells per window, rendered as one text."""
    return render_ranked(rank_vehicle_cells(vehicle_cell_freq(readings, time_col, window), n))


def latest_window_per_vehicle(stats: DataFrame) -> DataFrame:
    """The statistics row of each id's latest window (greatest start), window dropped."""
    latest = stats.groupBy("id").agg(
        F.max_by(F.struct("min_speed", "max_speed", "mean_speed", "count"), F.col("start")).alias("s")
    )
    return latest.select("id", "s.min_speed", "s.max_speed", "s.mean_speed", "s.count")
