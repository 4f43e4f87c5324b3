"""CSV exports read from a watched folder as files arrive, each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schema import NUMERIC_FIELDS, TEXT_FIELDS
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sinks.store import ResultStore
from fleetlens.sources import csv_exports
from fleetlens.streaming.common import StreamSettings, start

SCAN_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in TEXT_FIELDS]
    + [T.StructField(n, T.DoubleType()) for n in NUMERIC_FIELDS]
)
REFUSED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("first_bad_line", T.LongType()),
        T.StructField("bad_lines", T.LongType()),
    ]
)


def readings_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SCAN_SCHEMA, ("file_name", "line_no"))


def refused_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, REFUSED_SCHEMA, ("file_name",))


def export_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``folder`` as text lines (line feed only ends a line; a carriage return
    stays part of its line), with the file metadata the line numbering needs."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("value", "_metadata")


def csv_folder_stream(
    spark: SparkSession,
    folder: str,
    readings: ResultStore,
    refused: ResultStore,
    settings: StreamSettings,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Typed readings of every arriving file without a bad line; refused files are named.

    The file source's checkpoint records which files were read, so each file is read
    once across restarts; each batch holds whole files, so the refusal of a file is
    decided inside the batch that reads it.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = csv_exports.lines_of_text_files(batch).persist()
        parsed = csv_exports.parse_lines(lines)
        readings.write(csv_exports.csv_scan(lines), batch_id)
        refused.write(csv_exports.refused_files(parsed), batch_id)
        lines.unpersist()
        settings.after_write([readings, refused], batch_id)

    return start(export_file_stream(spark, folder, max_files_per_trigger), "append", on_batch, settings)
