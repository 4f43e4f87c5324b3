"""Data-quality views: what the speed cap drops, per-unit activity, and how late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import snap_half_ceiling
from fleetlens.operators.filters import DEFAULT_MAX_SPEED
from fleetlens.operators.movement import has_fix
from fleetlens.operators.series import fold_of_earlier
from fleetlens.operators.windows import flatten_window, tumbling


def speed_cap_rejects(readings: DataFrame, max_speed: float = DEFAULT_MAX_SPEED) -> DataFrame:
    """Readings the speed cap drops, with the reason: ``unknown`` (no readable speed) or
    ``over_cap``.  Together with the capped readings they hold every reading once."""
    speed = F.col("speed_kmh")
    reason = F.when(speed.isNull(), F.lit("unknown")).when(speed > F.lit(float(max_speed)), F.lit("over_cap"))
    return readings.select("partition", "offset", "ingest_ts", "id", "speed_kmh", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def unit_activity(readings: DataFrame, bucket: str = "1 hour", max_speed: float = DEFAULT_MAX_SPEED) -> DataFrame:
    """Per unit id and hour of record time: readings, distinct 3-decimal cells visited,
    readings without a fix (0.0, 0.0 or a missing coordinate), readings with an unknown or
    implausible speed (negative or over the cap), and the largest plausible speed.

    Distinct cells are counted exactly in two steps (per unit, hour and cell first), so a
    unit shared by many devices is pre-aggregated in every task before either shuffle.
    """
    lat, lon, speed = F.col("latitude"), F.col("longitude"), F.col("speed_kmh")
    no_fix = lat.isNull() | lon.isNull() | ((lat == 0.0) & (lon == 0.0))
    implausible = speed.isNull() | (speed < 0.0) | (speed > F.lit(float(max_speed)))
    plausible_speed = F.when(~implausible, speed)
    per_cell = readings.groupBy(
        tumbling("ingest_ts", bucket).alias("window"),
        "id",
        F.when(~no_fix, F.round(lat, 3)).alias("cell_lat"),
        F.when(~no_fix, F.round(lon, 3)).alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(no_fix.cast("long")).alias("no_fix"),
        F.sum(implausible.cast("long")).alias("bad_speed"),
        F.max(plausible_speed).alias("top_speed"),
    )
    per_unit = per_cell.groupBy("window", "id").agg(
        F.sum("n").alias("readings"),
        F.count("cell_lat").alias("cells"),
        F.sum("no_fix").alias("no_fix_readings"),
        F.sum("bad_speed").alias("bad_speed_readings"),
        F.max("top_speed").alias("max_speed"),
    )
    return per_unit.select(
        *flatten_window(), "id", "readings", "cells", "no_fix_readings", "bad_speed_readings", "max_speed"
    )


def late_record_profile(records: DataFrame, width: int = 1 << 16) -> DataFrame:
    """Per topic partition, how many records lag the greatest earlier record time by each number of seconds.

    ``records`` has one row per record.  ``lag_s`` is rounded up; ``records_beyond`` counts the records that a
    watermark delay of ``lag_s`` seconds would lose.  Offsets are worked on in blocks of ``width``.
    """
    times = records.select("partition", "offset", F.unix_micros("ingest_ts").alias("at"))
    known = fold_of_earlier(times, ["partition"], "offset", F.col("at"), F.max, F.greatest, width, "latest")
    lag = F.greatest(F.coalesce(F.col("latest") - F.col("at"), F.lit(0)), F.lit(0))
    seconds = F.expr("(lag + 999999) div 1000000")
    counts = known.select("partition", lag.alias("lag")).groupBy("partition", seconds.alias("lag_s")).agg(F.count(F.lit(1)).alias("records"))
    greater = Window.partitionBy("partition").orderBy(F.desc("lag_s")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("records_beyond", F.coalesce(F.sum("records").over(greater), F.lit(0)))


def fleet_activity_summary(readings: DataFrame, bucket: str = "1 hour", max_speed: float = DEFAULT_MAX_SPEED) -> DataFrame:
    """Per unit id and hour: readings, distinct two-decimal cells, and the share of faulty readings.

    A reading is faulty without a fix or with a speed that the cap drops.  Null ids form one group.
    """
    fix, lat, lon = has_fix(), F.col("latitude"), F.col("longitude")
    faulty = ~fix | F.coalesce(F.col("speed_kmh") > F.lit(float(max_speed)), F.lit(True))
    per_cell = readings.groupBy(
        tumbling("ingest_ts", bucket).alias("window"), "id",
        F.when(fix, snap_half_ceiling(lat)).alias("cell_lat"), F.when(fix, snap_half_ceiling(lon)).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(faulty.cast("long")).alias("faulty"))
    per_unit = per_cell.groupBy("window", "id").agg(
        F.sum("n").alias("readings"), F.count("cell_lat").alias("distinct_cells"), (F.sum("faulty") / F.sum("n")).alias("faulty_share")
    )
    return per_unit.select(*flatten_window(), "id", "readings", "distinct_cells", "faulty_share")
