"""Comparing a job's result with its expected DuckDB SQL (used by the test suite)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import DataFrame

TABLES = ("vehicle_messages", "reading_files", "watch_areas", "region_stats_prior", "vehicle_stats_prior")


def duckdb_result(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a DuckDB query over the tables of ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(value):
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else ("num", value)
    if isinstance(value, (int, decimal.Decimal)):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    return ("str", str(value))


def _sorted(rows) -> list[tuple]:
    normed = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normed, key=lambda r: tuple((k[0], str(k[1:])) for k in r))


def _close(a, b, rel: float) -> bool:
    if a[0] == "num" and b[0] == "num":
        return a[1] == b[1] or abs(a[1] - b[1]) <= rel * max(abs(a[1]), abs(b[1]), 1e-300)
    return a == b


def compare(result: DataFrame, expected, rel: float = 1e-12) -> list[str]:
    """Differences between a Spark result and expected rows (as multisets), empty if equal.

    ``expected`` is ``(columns, rows)`` as :func:`duckdb_result` returns, or a DataFrame.
    """
    if isinstance(expected, DataFrame):
        expected = (expected.columns, [tuple(r) for r in expected.collect()])
    columns, rows = expected
    problems = []
    if list(result.columns) != list(columns):
        return [f"columns differ: {list(result.columns)} vs {list(columns)}"]
    a, b = _sorted(tuple(r) for r in result.collect()), _sorted(rows)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"row {i}: {ra} vs {rb}")
            if len(problems) > 5:
                break
    return problems
