"""Where units are and how they move: trips, visits to watch areas, and latest positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.region import area_membership
from fleetlens.operators.series import numbered, runs
from fleetlens.operators.windows import device_time

TRIP_GAP_SECONDS = 300
TRIP_BLOCK_SECONDS = 3600
VISIT_BLOCK_TIMES = 4096

POSITION_ORDER = ("reading_time", "ingest_ts", "partition", "offset")
POSITION_COLUMNS = ("id", *POSITION_ORDER, "latitude", "longitude", "speed_kmh")


def has_fix() -> Column:
    """Whether a reading has a position; units without a fix report none, or 0.0 twice."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0.0) & (lon == 0.0))


def timed_units(readings: DataFrame) -> DataFrame:
    """Readings with an id and a valid device time, held in ``reading_time``."""
    timed = readings.withColumn("reading_time", device_time(F.col("timestamp")))
    return timed.where(F.col("id").isNotNull() & F.col("reading_time").isNotNull())


def vehicle_trips(readings: DataFrame, gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Each unit's trips by device time: a silence of more than ``gap`` seconds starts a new one.

    ``readings`` counts repeated ones too; ``distance_km`` is the span of the odometer, null without one.
    Readings of one unit and second are added up before anything is put in order.
    """
    seconds = timed_units(readings).groupBy("id", F.unix_seconds("reading_time").alias("at")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("odometer").alias("low"), F.max("odometer").alias("high")
    )
    trips = runs(seconds, ["id"], "at", gap, max(TRIP_BLOCK_SECONDS, gap), {"readings": F.sum, "low": F.min, "high": F.max})
    return trips.select(
        "id", F.timestamp_seconds("first").alias("start"), F.timestamp_seconds("last").alias("end"), "readings",
        (F.col("high") - F.col("low")).alias("distance_km"),
    )


def area_visits(readings: DataFrame, areas: DataFrame) -> DataFrame:
    """Every visit of a unit to a watch area, with the first and last time it was seen inside.

    A visit is a longest run of the unit's successive reading times at which any of its readings is inside;
    silence does not end it.  ``times`` counts its distinct times.
    """
    fixes = timed_units(readings).where(has_fix()).select(
        "id", F.unix_seconds("reading_time").alias("at"), "latitude", "longitude"
    ).distinct()
    times = numbered(fixes.select("id", "at").distinct(), ["id"], "at", VISIT_BLOCK_TIMES)
    inside = area_membership(fixes, areas).select("area_id", "id", "at").distinct()
    points = inside.join(times, ["id", "at"]).select(
        "area_id", "id", "number", F.col("at").alias("start"), F.col("at").alias("end"), F.lit(1).alias("times")
    )
    visits = runs(points, ["area_id", "id"], "number", 1, VISIT_BLOCK_TIMES, {"start": F.min, "end": F.max, "times": F.sum})
    return visits.select("area_id", "id", F.timestamp_seconds("start").alias("start"), F.timestamp_seconds("end").alias("end"), "times")


def positions(readings: DataFrame) -> DataFrame:
    """The readings that tell where a unit was, in the columns of the live table."""
    return timed_units(readings).where(has_fix()).select(*POSITION_COLUMNS)


def latest_positions(readings: DataFrame) -> DataFrame:
    """Each unit's latest position by device time, then record time, partition and offset."""
    rest = [c for c in POSITION_COLUMNS if c != "id"]  # begins with the columns that decide
    return positions(readings).groupBy("id").agg(F.max(F.struct(*rest)).alias("last")).select("id", *[f"last.{c}" for c in rest])
