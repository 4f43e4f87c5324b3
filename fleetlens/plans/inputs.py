"""Reading the input tables of a tables folder, and the readings derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.decode import decode_lenient, decode_strict
from fleetlens.functions.geo import Box
from fleetlens.sources.parallelism import spread
from fleetlens.sources.topic import one_per_record, read_topic_archive, topic_records

TEST_AREA_ID = 101


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic, spread over the cores when it is a few unsplittable files."""
    archive = read_topic_archive(spark, f"{tables_dir.rstrip('/')}/vehicle_messages.parquet")
    return spread(archive, ("partition", "offset"))


def lenient_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leniently decoded readings, copies of a record not yet collapsed.

    Copies of a record are identical, so a filter keeps all of them or none: filter first
    and collapse afterwards, and the collapsing shuffle only carries the kept rows.
    """
    return decode_lenient(topic_records(messages(spark, tables_dir)))


def lenient_readings(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Leniently decoded readings, one per record (only ``columns`` beside the record key)."""
    return _collapse(lenient_records(spark, tables_dir), columns)


def strict_readings(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Strictly decoded readings, one per kept record (only ``columns`` beside the record key)."""
    return _collapse(decode_strict(topic_records(messages(spark, tables_dir))), columns)


def _collapse(readings: DataFrame, columns: tuple[str, ...] | None) -> DataFrame:
    if columns is not None:
        readings = readings.select("partition", "offset", *columns)
    return one_per_record(readings)


def area_box(spark: SparkSession, tables_dir: str, area_id: int = TEST_AREA_ID) -> Box:
    """The box of one watch area, read as a one-row parameter lookup; refuses unusable boxes."""
    rows = (
        table(spark, tables_dir, "watch_areas")
        .where(F.col("area_id") == F.lit(area_id))
        .select("min_lat", "max_lat", "min_lon", "max_lon")
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"watch area {area_id} not found exactly once")
    r = rows[0]
    return Box(r["min_lat"], r["max_lat"], r["min_lon"], r["max_lon"])


def reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines, spread by (file, line) so that no single file lands in one task."""
    lines = table(spark, tables_dir, "reading_files").select("file_name", "line_no", "line")
    return spread(lines, ("file_name", "line_no"))
