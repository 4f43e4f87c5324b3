"""Boxes and grid cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """A latitude / longitude box; a point is inside when strictly between both bounds."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def __post_init__(self) -> None:
        bounds = (self.min_lat, self.max_lat, self.min_lon, self.max_lon)
        if any(b is None or not isinstance(b, (int, float)) or not math.isfinite(b) for b in bounds):
            raise ValueError(f"box bounds must be finite numbers, got {bounds}")
        if not (self.min_lat < self.max_lat and self.min_lon < self.max_lon):
            raise ValueError(f"box needs min < max on both axes, got {bounds}")

    def contains(self, lat: Column, lon: Column) -> Column:
        """Strictly inside; edges and null coordinates are outside."""
        return (
            (lat > F.lit(self.min_lat))
            & (lat < F.lit(self.max_lat))
            & (lon > F.lit(self.min_lon))
            & (lon < F.lit(self.max_lon))
        )


def snap_half_up(x: Column, decimals: int = 3) -> Column:
    """Round to ``decimals`` places, ties away from zero, on the shortest decimal form."""
    return F.round(x, decimals)


def snap_half_ceiling(x: Column) -> Column:
    """``floor(x * 100 + 0.5) / 100`` in double arithmetic: two decimals, ties toward +inf.

    Beyond 2**52 every double is integral, so ``floor`` is the identity there; NaN and
    infinities pass through unchanged as in IEEE arithmetic.
    """
    y = x * F.lit(100.0) + F.lit(0.5)
    floored = F.when(F.abs(y) < F.lit(4.0e15), F.floor(y).cast("double")).otherwise(y)
    return floored / F.lit(100.0)


def double_text(x: Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit (41.6, 0.0)."""
    return x.cast("string")


def cell_key(lat: Column, lon: Column) -> Column:
    """The text ``LAT LON`` of an already-snapped cell."""
    return F.concat_ws(" ", double_text(lat), double_text(lon))
