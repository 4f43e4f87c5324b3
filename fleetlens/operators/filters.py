"""Row filters applied before area statistics and location counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import Box

DEFAULT_MAX_SPEED = 120.0


def speed_cap(readings: DataFrame, max_speed: float = DEFAULT_MAX_SPEED, col: str = "speed_kmh") -> DataFrame:
    """Keep readings with speed at most ``max_speed`` (compared as numbers); null speeds drop."""
    return readings.where(F.col(col) <= F.lit(float(max_speed)))


def bbox_filter(readings: DataFrame, box: Box, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Keep readings strictly inside ``box``; null coordinates drop."""
    return readings.where(box.contains(F.col(lat), F.col(lon)))
