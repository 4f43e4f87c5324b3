"""Batch jobs over a tables folder holding ``vehicle_messages``, ``reading_files``,
``watch_areas``, ``region_stats_prior`` and ``vehicle_stats_prior`` (Parquet).

Each function takes ``(spark, tables_dir)`` and returns the job's result DataFrame.
Area jobs use watch area 101 as their box unless a box is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.encode import json_encode as _json_encode
from fleetlens.functions.geo import Box, snap_half_ceiling as _half_ceiling, snap_half_up as _half_up
from fleetlens.operators import history, locations, movement, quality, region, traffic, vehicle
from fleetlens.operators.filters import bbox_filter as _bbox, speed_cap as _cap
from fleetlens.plans import inputs
from fleetlens.plans.publish import publish_exports
from fleetlens.session import scratch_path
from fleetlens.sinks.kafka import Topic
from fleetlens.sinks.quarantine import name_refused_files, quarantine_bad_lines, quarantine_strict_rejects
from fleetlens.sources import csv_exports
from fleetlens.sources.topic import one_per_record, topic_records, topic_text_records

# The send time stamped on published messages in the batch jobs, in epoch seconds: a
# fixed clock, so a rerun publishes identical messages.  2026-03-02 06:00:00 UTC.
FIXED_SEND_CLOCK = 1772431200


def _box(spark: SparkSession, tables_dir: str, box: Box | None) -> Box:
    return box if box is not None else inputs.area_box(spark, tables_dir)


# ---- sources and decoding ------------------------------------------------------------


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with their raw bytes and record time, one per (partition, offset)."""
    return one_per_record(topic_records(inputs.messages(spark, tables_dir)))


def topic_text_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with the value as UTF-8 text, one per (partition, offset)."""
    return one_per_record(topic_text_records(inputs.messages(spark, tables_dir))).select(
        "partition", "offset", "value"
    )


def decode_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.lenient_readings(spark, tables_dir)


def decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.strict_readings(spark, tables_dir)


def strict_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write the records that the strict decoder drops to a quarantine table, and read it."""
    return quarantine_strict_rejects(topic_records(inputs.messages(spark, tables_dir)), quarantine)


# ---- filters and cells ---------------------------------------------------------------


# Columns the area and location jobs use beside the record key.
POSITION_SPEED = ("ingest_ts", "latitude", "longitude", "speed_kmh")


def capped_readings(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Readings with speed at most 120, one per record (filtered before copies collapse)."""
    rows = _cap(inputs.lenient_records(spark, tables_dir))
    if columns is not None:
        rows = rows.select("partition", "offset", *columns)
    return one_per_record(rows)


def capped_boxed_readings(spark: SparkSession, tables_dir: str, box: Box, columns=POSITION_SPEED) -> DataFrame:
    rows = _bbox(_cap(inputs.lenient_records(spark, tables_dir)), box)
    return one_per_record(rows.select("partition", "offset", *columns))


def speed_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capped_readings(spark, tables_dir)


def bbox_filter(spark: SparkSession, tables_dir: str, box: Box | None = None) -> DataFrame:
    return one_per_record(_bbox(inputs.lenient_records(spark, tables_dir), _box(spark, tables_dir, box)))


def snap_half_up(spark: SparkSession, tables_dir: str, decimals: int = 3) -> DataFrame:
    r = inputs.lenient_readings(spark, tables_dir, ("latitude", "longitude"))
    return r.select(
        "partition", "offset",
        _half_up(F.col("latitude"), decimals).alias("latitude"),
        _half_up(F.col("longitude"), decimals).alias("longitude"),
    )


def snap_half_ceiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = inputs.strict_readings(spark, tables_dir, ("latitude", "longitude"))
    return r.select(
        "partition", "offset",
        _half_ceiling(F.col("latitude")).alias("latitude"),
        _half_ceiling(F.col("longitude")).alias("longitude"),
    )


def cell_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle.cell_keys(inputs.strict_readings(spark, tables_dir, ("latitude", "longitude")))


# ---- area statistics -----------------------------------------------------------------


def region_speed_stats(spark: SparkSession, tables_dir: str, box: Box | None = None) -> DataFrame:
    b = _box(spark, tables_dir, box)
    return region.region_speed_stats(capped_boxed_readings(spark, tables_dir, b), b)


def region_speed_by_reading_time(spark: SparkSession, tables_dir: str, box: Box | None = None) -> DataFrame:
    b = _box(spark, tables_dir, box)
    readings = capped_boxed_readings(spark, tables_dir, b, POSITION_SPEED + ("timestamp",))
    return region.region_speed_by_reading_time(readings, b)


def area_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = inputs.lenient_readings(spark, tables_dir, ("ingest_ts", "id", "speed_kmh", "latitude", "longitude"))
    members = region.area_membership(readings, inputs.table(spark, tables_dir, "watch_areas"))
    return members.select("area_id", "partition", "offset", "ingest_ts", "id", "speed_kmh")


def area_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = capped_readings(spark, tables_dir, POSITION_SPEED)
    return region.area_speed_stats(readings, inputs.table(spark, tables_dir, "watch_areas"))


def region_stats_audit(spark: SparkSession, tables_dir: str, box: Box | None = None) -> DataFrame:
    """Each window of the stored area table or the topic archive, and whether both agree."""
    stored, times = inputs.table(spark, tables_dir, "region_stats_prior"), inputs.table(spark, tables_dir, "vehicle_messages").select("timestamp")
    return region.audited_windows(stored, region_speed_stats(spark, tables_dir, box), times)


# ---- vehicle statistics and cells ----------------------------------------------------


# Columns the vehicle jobs use beside the record key.
VEHICLE_SPEED = ("ingest_ts", "id", "speed_kmh")
VEHICLE_POSITION = ("ingest_ts", "id", "latitude", "longitude")


def vehicle_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle.vehicle_speed_stats(inputs.strict_readings(spark, tables_dir, VEHICLE_SPEED))


def vehicle_cell_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle.vehicle_cell_freq(inputs.strict_readings(spark, tables_dir, VEHICLE_POSITION))


def vehicle_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle.rank_vehicle_cells(vehicle_cell_freq(spark, tables_dir))


def vehicle_top_locations_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle.vehicle_top_locations_text(inputs.strict_readings(spark, tables_dir, VEHICLE_POSITION))


def vehicle_top_text_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of distinct top-cell texts, as the one-column cell table stores them."""
    return vehicle_top_locations_text(spark, tables_dir).select("latitude_longitude_count").distinct()


def vehicle_stats_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-id latest-window statistics, the per-vehicle table after all windows are written."""
    return vehicle.latest_window_per_vehicle(vehicle_speed_stats(spark, tables_dir))


# ---- busiest locations ---------------------------------------------------------------


def location_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.location_freq(capped_readings(spark, tables_dir, POSITION_SPEED))


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.top_locations(location_freq(spark, tables_dir))


def top_locations_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.top_locations_per_window(location_freq(spark, tables_dir))


# ---- CSV exports ---------------------------------------------------------------------


def csv_scan(spark: SparkSession, tables_dir: str, refused: str | None = None) -> DataFrame:
    """Readings of the exports without a bad line; the others are named in a table at ``refused``."""
    lines = inputs.reading_lines(spark, tables_dir)
    return csv_exports.csv_scan(lines, name_refused_files(lines, refused))


def csv_bad_lines(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write the lines that stop their export from loading to a quarantine table, and read it."""
    return quarantine_bad_lines(inputs.reading_lines(spark, tables_dir), quarantine)


def csv_scan_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_exports.csv_scan_permissive(inputs.reading_lines(spark, tables_dir))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = csv_scan(spark, tables_dir)
    clock = F.timestamp_seconds(F.lit(FIXED_SEND_CLOCK))
    return _json_encode(readings, clock, keep=("file_name", "line_no"))


def readings_publish(spark: SparkSession, tables_dir: str, topic: Topic | None = None, report: str | None = None) -> DataFrame:
    """Publish the exports with a fixed send clock and return what was sent.

    Without a ``topic`` the messages go to files; failed exports are named in a table at ``report``.
    """
    clock = F.timestamp_seconds(F.lit(FIXED_SEND_CLOCK))
    topic = topic or Topic("parquet", {"path": scratch_path(spark, "published")})
    return publish_exports(inputs.reading_lines(spark, tables_dir), topic, clock, report)


def top_locations_approx(spark: SparkSession, tables_dir: str, epsilon: float = 0.001) -> DataFrame:
    from fleetlens.operators.approx import top_locations_approx as _approx

    return _approx(capped_readings(spark, tables_dir, POSITION_SPEED), epsilon)


def speed_cap_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings the speed cap drops, with the reason (unknown speed or over the cap)."""
    return quality.speed_cap_rejects(inputs.lenient_readings(spark, tables_dir, ("ingest_ts", "id", "speed_kmh")))


UNIT_POSITION = ("ingest_ts", "id", "latitude", "longitude", "speed_kmh")


def unit_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and hour: readings, cells, readings without a fix or with implausible speed."""
    return quality.unit_activity(inputs.lenient_readings(spark, tables_dir, UNIT_POSITION))


def fleet_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and hour: readings, distinct cells and the share of faulty readings."""
    return quality.fleet_activity_summary(inputs.lenient_readings(spark, tables_dir, UNIT_POSITION))


def late_record_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, how far records lag the latest earlier record time."""
    records = topic_records(inputs.messages(spark, tables_dir)).select("partition", "offset", "ingest_ts")
    return quality.late_record_profile(one_per_record(records))


# ---- movement and traffic ------------------------------------------------------------


def vehicle_trips(spark: SparkSession, tables_dir: str, gap: int = movement.TRIP_GAP_SECONDS) -> DataFrame:
    """Each unit's trips, split where it was silent for more than ``gap`` seconds."""
    return movement.vehicle_trips(inputs.lenient_readings(spark, tables_dir, ("timestamp", "id", "odometer")), gap)


def area_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit of a unit to a watch area.  Copies of a record add nothing here, so they stay."""
    return movement.area_visits(inputs.lenient_records(spark, tables_dir), inputs.table(spark, tables_dir, "watch_areas"))


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each unit was last seen."""
    return movement.latest_positions(inputs.lenient_records(spark, tables_dir))


def congestion_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median speed per cell and quarter of an hour against the cell's free-flow speed."""
    return traffic.congestion_map(capped_readings(spark, tables_dir, POSITION_SPEED))


def busy_zones(spark: SparkSession, tables_dir: str, factor: float = traffic.BUSY_FACTOR) -> DataFrame:
    """Busy cells joined into whole places."""
    return traffic.busy_zones(capped_readings(spark, tables_dir, POSITION_SPEED), factor)


def area_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each unit takes from one watch area to another.  Copies of a record add nothing here, so they stay."""
    return traffic.area_travel_times(inputs.lenient_records(spark, tables_dir), inputs.table(spark, tables_dir, "watch_areas"))


def reading_history(spark: SparkSession, tables_dir: str, path: str | None = None, refused: str | None = None) -> DataFrame:
    """Write every distinct reading of the topic archive and the exports to the table at ``path``, and read it.

    Exports with a bad line are left out and named in a table at ``refused``.
    """
    readings = history.reading_history(inputs.lenient_readings(spark, tables_dir), csv_scan(spark, tables_dir, refused))
    path = path or scratch_path(spark, "reading-history")
    readings.write.parquet(path)
    return spark.read.schema(readings.schema).parquet(path)
