"""Where and when traffic is slow, where it gathers, and how long it takes between areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import snap_half_up
from fleetlens.operators.filters import DEFAULT_MAX_SPEED, speed_cap
from fleetlens.operators.graph import components
from fleetlens.operators.locations import CELL_DECIMALS
from fleetlens.operators.movement import area_visits, has_fix
from fleetlens.operators.series import fold_of_earlier
from fleetlens.operators.windows import flatten_window, tumbling
from fleetlens.session import written

BUSY_FACTOR = 3.0
JOURNEY_BLOCK_SECONDS = 3600


def counted_percentile(counted: DataFrame, keys: list[str], value: str, percent: int, name: str) -> DataFrame:
    """The smallest value that at least ``percent`` of each group's values do not exceed, and their number.

    ``counted`` has a row per distinct value with its count in ``n``, so a group costs as much as it has
    different values, however often they occur.
    """
    group = Window.partitionBy(*keys)
    up_to = F.sum("n").over(group.orderBy(value))
    reached = counted.withColumn("__reached", up_to * 100 >= F.sum("n").over(group) * percent)
    return reached.groupBy(*keys).agg(F.min(F.when(F.col("__reached"), F.col(value))).alias(name), F.sum("n").alias("readings"))


def congestion_map(
    readings: DataFrame, period: str = "15 minutes", free_percent: int = 85, decimals: int = CELL_DECIMALS, max_speed: float = DEFAULT_MAX_SPEED
) -> DataFrame:
    """Each cell's median speed per period against its own free-flow speed.

    Free flow is the ``free_percent``-th percentile of all the cell's speeds; ``flow`` is the median as a share
    of it, null where it is not above zero.
    """

    def snapped(name: str) -> Column:
        return snap_half_up(F.col(name), decimals).alias(name)

    located = speed_cap(readings, max_speed).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cell = ["latitude", "longitude"]
    counted = located.select(tumbling("ingest_ts", period).alias("window"), *map(snapped, cell), "speed_kmh").groupBy(
        "window", *cell, "speed_kmh"
    ).agg(F.count(F.lit(1)).alias("n"))
    medians = counted_percentile(counted, ["window", *cell], "speed_kmh", 50, "median_speed")
    overall = counted.groupBy(*cell, "speed_kmh").agg(F.sum("n").alias("n"))
    free = counted_percentile(overall, cell, "speed_kmh", free_percent, "free_speed").drop("readings")
    return medians.join(free, cell).select(
        *flatten_window(), *cell, "readings", "median_speed", "free_speed",
        F.when(F.col("free_speed") > 0, F.col("median_speed") / F.col("free_speed")).alias("flow"),
    )


def busy_zones(readings: DataFrame, factor: float = BUSY_FACTOR, decimals: int = CELL_DECIMALS, max_speed: float = DEFAULT_MAX_SPEED) -> DataFrame:
    """Whole busy places: cells with ``factor`` times the mean readings of a cell, joined where they touch.

    A zone is named by its cell with most readings (ties: smallest latitude, then longitude).  Cells touch at
    sides and corners; longitude does not wrap.
    """
    step = 10.0**-decimals
    located = speed_cap(readings, max_speed).where(has_fix())
    snapped = [snap_half_up(F.col(c), decimals).alias(c) for c in ("latitude", "longitude")]
    cells = written(located.select(*snapped).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("readings")), "cells")
    total, number = cells.agg(F.sum("readings"), F.count(F.lit(1))).first()
    busy = cells.where(F.col("readings") * F.lit(float(number)) >= F.lit(factor * (total or 0)))
    busy = written(busy.withColumn("cell", F.monotonically_increasing_id()), "busy-cells")

    # Every pair of touching cells is found once, from one of its two sides.
    ahead = F.explode(F.array(*[F.struct(F.lit(a * step).alias("lat"), F.lit(b * step).alias("lon")) for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))]))
    beside = busy.select("cell", "latitude", "longitude", ahead.alias("to")).select(
        F.col("cell").alias("a"), *[snap_half_up(F.col(c) + F.col(f"to.{c[:3]}"), decimals).alias(c) for c in ("latitude", "longitude")]
    )
    links = beside.join(busy.select(F.col("cell").alias("b"), "latitude", "longitude"), ["latitude", "longitude"]).select("a", "b")
    zoned = busy.join(components(links), F.col("cell") == F.col("node"), "left")
    most = F.min(F.struct((-F.col("readings")).alias("n"), "latitude", "longitude"))
    extremes = [bound(c).alias(f"{name}_{c[:3]}") for c in ("latitude", "longitude") for name, bound in (("min", F.min), ("max", F.max))]
    zones = zoned.groupBy(F.coalesce("root", "cell")).agg(
        most.alias("centre"), F.count(F.lit(1)).alias("cells"), F.sum("readings").alias("readings"), *extremes
    )
    return zones.select("centre.latitude", "centre.longitude", "cells", "readings", "min_lat", "max_lat", "min_lon", "max_lon")


def area_travel_times(readings: DataFrame, areas: DataFrame) -> DataFrame:
    """How often and how fast each unit went from one watch area to another.

    A journey leads from the last time inside one area, but not the other, to the first time inside the
    other, but not the one, with neither in between.  Only first and last times of visits can begin or end
    one, so for each pair of areas that a unit visited these are put in order, in blocks of time.
    """
    visits = written(
        area_visits(readings, areas).select("id", "area_id", F.unix_seconds("start").alias("first"), F.unix_seconds("end").alias("last")), "visits"
    )
    visited = visits.groupBy("id").agg(F.collect_set("area_id").alias("others"))  # at most one for each watch area
    bounds = visits.select("id", "area_id", F.explode(F.array(
        F.struct(F.col("first").alias("at"), F.lit(True).alias("enters")), F.struct(F.col("last").alias("at"), F.lit(False).alias("enters"))
    )).alias("bound")).select("id", "area_id", "bound.*")
    paired = bounds.join(visited, "id").select("*", F.explode("others").alias("other")).where("area_id != other")
    pair = ["id", "low", "high"]

    def seen(area: str, enters: bool) -> Column:
        return F.max((F.col("area_id") == F.col(area)) & (F.col("enters") == F.lit(enters)))

    # Whether a visit of either area begins or ends at a time; one that goes on shows at its next bound.
    marks = {f"{area}_{'in' if enters else 'out'}": seen(area, enters) for area in ("low", "high") for enters in (True, False)}
    times = paired.select("id", F.least("area_id", "other").alias("low"), F.greatest("area_id", "other").alias("high"), "area_id", "at", "enters").groupBy(
        *pair, "at"
    ).agg(*[mark.alias(name) for name, mark in marks.items()])
    steps = fold_of_earlier(times, pair, "at", F.struct("at", *marks), F.max, F.greatest, JOURNEY_BLOCK_SECONDS, "before")

    def journey(start: str, end: str) -> Column:
        left = F.col(f"before.{start}_out") & ~F.col(f"before.{end}_in") & ~F.col(f"before.{end}_out")
        return left & F.col(f"{end}_in") & ~F.col(f"{start}_in") & ~F.col(f"{start}_out")

    up, down = journey("low", "high"), journey("high", "low")
    made = steps.where(up | down).select(
        "id", F.when(up, F.col("low")).otherwise(F.col("high")).alias("from_area_id"), F.when(up, F.col("high")).otherwise(F.col("low")).alias("to_area_id"),
        (F.col("at") - F.col("before.at")).alias("seconds"),
    )
    key = ["id", "from_area_id", "to_area_id"]
    counted = written(made.groupBy(*key, "seconds").agg(F.count(F.lit(1)).alias("n")), "journeys")
    least = counted.groupBy(*key).agg(F.min("seconds").alias("min_s"))
    return counted_percentile(counted, key, "seconds", 50, "median_s").join(least, key).select(
        *key, F.col("readings").alias("journeys"), "min_s", "median_s"
    )
