"""Device log exports in CSV form.

An export is a file whose first line is a header (names vary and bind nothing) followed by
data lines of ten fields taken by position: timestamp, id, type, latitude, longitude,
speed_kmh, acceleration, distance, odometer, pos.  Input here is one row per text line
(``file_name, line_no, line``) so that a file of any size is spread over many tasks.

Line rules: one trailing carriage return is dropped; fields split on commas; a field in
double quotes may hold commas and a doubled quote stands for one quote; fields past the
tenth are ignored.  A data line is *bad* when it is empty, has fewer than ten fields, or
one of fields 4 to 10 is not a number (see :mod:`fleetlens.functions.numbers`).  A file
holding any bad line is refused as a whole by :func:`csv_scan`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import is_number_text, number_text_to_double
from fleetlens.schema import NUMERIC_FIELDS, TEXT_FIELDS

FIELD_COUNT = 10
# One field per match, each after its comma (the line is read with a comma in front, so no
# match is empty): a quoted part (commas and doubled quotes inside) and the text after it, or
# plain text.  Nothing is given back once matched, so a field of any length is one pass.
QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
FIELD_PATTERN = f',({QUOTED}[^,]*+|[^,]*+)'

READING_COLUMNS = ("file_name", "line_no") + TEXT_FIELDS + NUMERIC_FIELDS


def strip_carriage_return(line: Column) -> Column:
    """Drop one carriage return at the very end of a line."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """The unquoted fields of one CSV line; an empty line has no fields."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.transform(raw, _unquote)
    )


def _unquote(f: Column) -> Column:
    inner = F.regexp_extract(f, f"^{QUOTED}", 1)
    after = F.substring(f, F.length(inner) + 3, F.length(f))
    plain = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)
    return F.when(f.rlike(f"^{QUOTED}"), plain).otherwise(f)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header skipped) with typed fields and a ``bad`` flag.

    Numbers that are not readable give null; missing fields give null.
    """
    text = strip_carriage_return(F.col("line"))
    fields = F.col("__fields")
    parsed = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "line", split_fields(text).alias("__fields")
    )
    numeric_ok = F.lit(True)
    for i in range(len(TEXT_FIELDS), FIELD_COUNT):
        numeric_ok = numeric_ok & is_number_text(F.get(fields, i))
    bad = (F.size(fields) < FIELD_COUNT) | ~F.coalesce(numeric_ok, F.lit(False))
    cols = [F.get(fields, i).alias(name) for i, name in enumerate(TEXT_FIELDS)]
    cols += [
        number_text_to_double(F.get(fields, len(TEXT_FIELDS) + i)).alias(name)
        for i, name in enumerate(NUMERIC_FIELDS)
    ]
    return parsed.select("file_name", "line_no", "line", *cols, bad.alias("bad"))


def refused_files(parsed: DataFrame) -> DataFrame:
    """One row per file holding a bad line: ``file_name, first_bad_line, bad_lines``.

    A partial aggregate per task, so even a file spread over many tasks is cheap.
    """
    return (
        parsed.where(F.col("bad"))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("first_bad_line"), F.count(F.lit(1)).alias("bad_lines"))
    )


def csv_scan(lines: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """Typed readings of every data line of the files that hold no bad line.

    ``refused`` names the files that give no rows (default: :func:`refused_files` of these lines).  The anti
    join's right side has one row per refused file; adaptive execution broadcasts it when
    it is small and falls back to a (skew-split) shuffle join when it is not.
    """
    parsed = parse_lines(lines)
    names = (refused if refused is not None else refused_files(parsed)).select("file_name")
    return parsed.join(names, "file_name", "left_anti").select(*READING_COLUMNS)


def csv_bad_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: every bad data line, exactly as stored."""
    return parse_lines(lines).where(F.col("bad")).select("file_name", "line_no", "line")


def csv_scan_permissive(lines: DataFrame) -> DataFrame:
    """Every data line, bad ones included, with a ``bad`` flag and nulls for unreadable values."""
    return parse_lines(lines).select(*READING_COLUMNS, "bad")


def lines_of_text_files(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Number the lines of text files read with the ``text`` source.

    ``file_name`` is the path below ``folder``, so equal names in different sub-folders stay apart;
    without ``folder`` it is the bare name.

    ``files`` must come straight from ``spark.read.text`` / ``readStream.text`` (row order
    within each input split intact).  Each split is a byte range of one file; a line
    belongs to the split it starts in.  The line number is the count of lines in earlier
    splits of the same file plus the position inside the split, so a file of any size
    is numbered without gathering it into one task.
    """
    name = F.col("_metadata.file_name")
    if folder:
        root = re.sub(r"^[a-z][a-z0-9+.-]*:/*", "/", folder).rstrip("/") + "/"
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        name = F.substring(path, F.instr(path, root) + len(root), F.length(path))
    tagged = files.select(
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("__row"),
        F.col("value").alias("line"),
    )
    blocks = tagged.groupBy("file_name", "block_start").agg(
        F.min("__row").alias("__first_row"), F.count(F.lit(1)).alias("__lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__lines").over(earlier), F.lit(0)))
    return tagged.join(blocks, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("__before") + (F.col("__row") - F.col("__first_row")) + 1).cast("long").alias("line_no"),
        "line",
    )


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a folder of CSV exports as numbered lines."""
    return lines_of_text_files(spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path), path)
