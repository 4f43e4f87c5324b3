"""Quarantine tables: rejected input kept as it arrived, so it can be counted and repaired.

A path that is left out stands for a new folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.functions.decode import strict_rejects
from fleetlens.session import scratch_path
from fleetlens.sources import csv_exports
from fleetlens.sources.topic import one_per_record


def write_quarantine(rejected: DataFrame, path: str | None, name: str = "quarantine", mode: str = "append") -> DataFrame:
    """Write rejected rows to the Parquet table at ``path`` and return the table as read back."""
    path = path or scratch_path(rejected.sparkSession, name)
    rejected.write.mode(mode).parquet(path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path)


def quarantine_bad_lines(lines: DataFrame, path: str | None = None, mode: str = "append") -> DataFrame:
    """The CSV lines that would stop their export from loading, exactly as stored."""
    return write_quarantine(csv_exports.csv_bad_lines(lines), path, "bad-lines", mode)


def quarantine_strict_rejects(records: DataFrame, path: str | None = None, mode: str = "append") -> DataFrame:
    """The topic records the strict decoder drops (value as UTF-8 text), copies of a record once."""
    return write_quarantine(one_per_record(strict_rejects(records)), path, "strict-rejects", mode)


def name_refused_files(lines: DataFrame, path: str | None = None) -> DataFrame:
    """The exports that hold a bad line: ``file_name, first_bad_line, bad_lines``.

    ``path`` must not exist yet, so that a repaired file is not refused for an earlier run.
    """
    return write_quarantine(csv_exports.refused_files(csv_exports.parse_lines(lines)), path, "refused-files", "errorifexists")
