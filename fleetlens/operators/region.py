"""Area speed statistics: one box, every watch area, or device time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import Box
from fleetlens.functions.stats import speed_aggregates
from fleetlens.operators.filters import DEFAULT_MAX_SPEED, bbox_filter, speed_cap
from fleetlens.operators.windows import device_time, flatten_window, tumbling

REGION_NAMES = {"mean": "mean_speed", "min": "min_speed", "max": "max_speed", "count": "count_speed"}
REGION_COLUMNS = ("start", "end", "mean_speed", "min_speed", "max_speed", "count_speed")

# Smallest grid step (degrees) used to pair readings with watch areas by an equi-join on cells,
# cells along the longer side of an area, and where the outermost cells begin.
AREA_GRID_DEGREES = 0.01
CELLS_PER_SIDE = 8
FARTHEST_DEGREES = 1000.0

# How far a stored mean may lie from the true one and still be equal.
MEAN_TOLERANCE = 0.000001


def region_speed_windows(
    readings: DataFrame,
    box: Box,
    time_col: str | Column = "ingest_ts",
    window: str = "10 seconds",
    max_speed: float = DEFAULT_MAX_SPEED,
) -> DataFrame:
    """Capped, boxed readings grouped by window, still carrying the ``window`` struct."""
    kept = bbox_filter(speed_cap(readings, max_speed), box)
    return kept.groupBy(tumbling(time_col, window).alias("window")).agg(
        *speed_aggregates(F.col("speed_kmh"), REGION_NAMES)
    )


def region_speed_stats(
    readings: DataFrame,
    box: Box,
    time_col: str | Column = "ingest_ts",
    window: str = "10 seconds",
    max_speed: float = DEFAULT_MAX_SPEED,
) -> DataFrame:
    """Mean, min, max and count of capped speed per window inside ``box``.

    One row per window holding at least one reading.  Grouping on the window alone is a
    partial-then-final aggregate: each task pre-aggregates before the shuffle.
    """
    stats = region_speed_windows(readings, box, time_col, window, max_speed)
    return stats.select(*flatten_window(), *REGION_COLUMNS[2:])


def region_speed_by_reading_time(
    readings: DataFrame, box: Box, window: str = "10 seconds", max_speed: float = DEFAULT_MAX_SPEED
) -> DataFrame:
    """Area statistics windowed on the device's own timestamp text instead of record time."""
    timed = readings.withColumn("__device_ts", device_time(F.col("timestamp"))).where(
        F.col("__device_ts").isNotNull()
    )
    return region_speed_stats(timed, box, "__device_ts", window, max_speed)


def usable_areas(areas: DataFrame) -> DataFrame:
    """Watch areas whose four bounds are set, with min below max on both axes; bounds may be infinite."""
    bounds = [F.col(c) for c in ("min_lat", "max_lat", "min_lon", "max_lon")]
    given = F.lit(True)
    for b in bounds:
        given = given & b.isNotNull() & ~F.isnan(b)
    return areas.where(given & (F.col("min_lat") < F.col("max_lat")) & (F.col("min_lon") < F.col("max_lon")))


def _cell(x: Column, level: Column, step: float) -> Column:
    """Number of the grid cell that holds ``x``; cells double in size with each level.

    The outermost cells reach to infinity.
    """
    edge = F.lit(FARTHEST_DEGREES)
    return F.floor(F.greatest(F.least(x, edge), -edge) / (F.lit(step) * F.pow(F.lit(2.0), level)))


def area_cells(areas: DataFrame, step: float = AREA_GRID_DEGREES) -> DataFrame:
    """Each usable area once per grid cell it touches (``level, cell_lat, cell_lon``).

    The cell size follows the area's longer side, so no area has more than CELLS_PER_SIDE + 1 cells
    along either.
    """
    edge = F.lit(2 * FARTHEST_DEGREES)
    side = F.least(F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon")), edge)
    level = F.greatest(F.ceil(F.log2(side / (step * CELLS_PER_SIDE))), F.lit(0)).cast("int")
    leveled = usable_areas(areas).select("area_id", "min_lat", "max_lat", "min_lon", "max_lon", level.alias("level"))

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(_cell(F.col(low), F.col("level"), step), _cell(F.col(high), F.col("level"), step)))

    return leveled.select("*", cells("min_lat", "max_lat").alias("cell_lat")).select(
        "*", cells("min_lon", "max_lon").alias("cell_lon")
    )


def area_membership(readings: DataFrame, areas: DataFrame, step: float = AREA_GRID_DEGREES) -> DataFrame:
    """One row per reading and watch area strictly containing it (areas may overlap).

    A spatial join without pairing every reading with every area: both are keyed by grid cell, joined
    on the cell, and then the exact strict box test is applied.  Readings take one cell for each cell
    size that the areas use (at most about twenty sizes exist); adaptive execution broadcasts the area
    side when it is small and otherwise shuffles both sides, splitting hot cells.
    """
    cells = area_cells(areas, step)
    levels = sorted(r["level"] for r in cells.select("level").distinct().collect())
    located = (
        readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
        .withColumns({f"cell_{c}": _cell(F.col(name), F.col("level"), step) for c, name in (("lat", "latitude"), ("lon", "longitude"))})
    )
    joined = located.join(cells, ["level", "cell_lat", "cell_lon"])
    inside = (
        (F.col("latitude") > F.col("min_lat"))
        & (F.col("latitude") < F.col("max_lat"))
        & (F.col("longitude") > F.col("min_lon"))
        & (F.col("longitude") < F.col("max_lon"))
    )
    return joined.where(inside).drop("level", "cell_lat", "cell_lon", "min_lat", "max_lat", "min_lon", "max_lon")


def area_speed_stats(
    readings: DataFrame,
    areas: DataFrame,
    time_col: str = "ingest_ts",
    window: str = "10 seconds",
    max_speed: float = DEFAULT_MAX_SPEED,
    step: float = AREA_GRID_DEGREES,
) -> DataFrame:
    """Area statistics for every watch area at once, keyed by ``area_id`` and window."""
    members = area_membership(speed_cap(readings, max_speed).select(time_col, "latitude", "longitude", "speed_kmh"), areas, step)
    stats = members.groupBy("area_id", tumbling(time_col, window).alias("window")).agg(
        *speed_aggregates(F.col("speed_kmh"), REGION_NAMES)
    )
    return stats.select("area_id", *flatten_window(), *REGION_COLUMNS[2:])


def audited_windows(stored: DataFrame, true: DataFrame, record_times: DataFrame) -> DataFrame:
    """Compare a stored table of area statistics with the true one, window by window.

    ``status`` is ``equal``, ``different``, ``missing`` (not stored), ``extra`` (stored, but nothing was
    recorded) or ``uncovered`` (stored, but before or after all of ``record_times``, which has one column).
    """
    at = F.unix_micros(F.col(record_times.columns[0]))
    earliest, latest = record_times.agg(F.min(at), F.max(at)).first()

    def figures(stats: DataFrame, name: str) -> DataFrame:
        return stats.select("start", "end", F.struct(*REGION_COLUMNS[2:]).alias(name))

    def number(column: str) -> Column:
        return F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))

    same = [number(f"stored.{c}") == number(f"true.{c}") for c in ("count_speed", "min_speed", "max_speed")]
    close = F.abs(number("stored.mean_speed") - number("true.mean_speed")) <= MEAN_TOLERANCE
    equal = F.coalesce(same[0] & same[1] & same[2] & close, F.lit(False))
    outside = F.lit(True)
    if earliest is not None:
        outside = (F.unix_micros("end") <= earliest) | (F.unix_micros("start") > latest)
    status = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("true").isNull(), F.when(outside, "uncovered").otherwise("extra"))
        .when(equal, "equal").otherwise("different")
    )
    both = figures(stored, "stored").join(figures(true, "true"), ["start", "end"], "full")
    return both.select(
        "start", "end", status.alias("status"), F.col("stored.count_speed").alias("stored_count"), F.col("true.count_speed").alias("true_count")
    )
