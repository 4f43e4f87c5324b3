"""Builders of small topic records for tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from fleetlens.schema import TOPIC_ENVELOPE

EPOCH = dt.datetime(2024, 1, 1)


def reading(id="a", latitude=39.752, longitude=-104.97, speed_kmh=9.5, **extra):
    value = {
        "timestamp": "2024-01-01 00:00:00", "id": id, "type": "car", "latitude": latitude,
        "longitude": longitude, "speed_kmh": speed_kmh, "acceleration": 0.5, "distance": 2.0,
        "odometer": 10.0, "pos": 3.0, "ts": 1704067200,
    }
    value.update(extra)
    return value


def record(value, second: float, offset: int, partition: int = 0, raw: bytes | None = None):
    """One topic-shaped row; ``value`` is a dict (encoded as JSON) or text, or ``raw`` bytes."""
    if raw is None:
        raw = value.encode("utf-8") if isinstance(value, str) else json.dumps(value).encode("utf-8")
    return (None, bytearray(raw), "vehicle_positions", partition, offset,
            EPOCH + dt.timedelta(seconds=second), 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, TOPIC_ENVELOPE)
