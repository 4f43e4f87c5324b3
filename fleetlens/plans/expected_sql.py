"""DuckDB SQL stating what the batch jobs return, used to check them.

Each ``sql/NAME.sql`` holds one query over the input tables registered as DuckDB views
under their own names.  ``sql/readings.sql`` holds the shared decoding steps; a query
file refers to them by starting with ``WITH {readings}``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

TEXT_FIELDS = ("timestamp", "id", "type")
NUMERIC_FIELDS = ("latitude", "longitude", "speed_kmh", "acceleration", "distance", "odometer", "pos")
NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
DECIMAL_REGEX = r"\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*"


def _lenient_text(name: str) -> str:
    p = f"'$.{name}'"
    return (
        f"    CASE json_type(j, {p}) WHEN 'VARCHAR' THEN json_extract_string(j, {p}) WHEN 'NULL' THEN NULL "
        f"ELSE CAST(json_extract(j, {p}) AS VARCHAR) END AS \"{name}\""
    )


def _lenient_number(name: str) -> str:
    p = f"'$.{name}'"
    return (
        f"    CASE WHEN json_type(j, {p}) IN {NUMBER_TYPES} THEN CAST(json_extract(j, {p}) AS DOUBLE) "
        f"WHEN json_type(j, {p}) = 'VARCHAR' AND regexp_full_match(json_extract_string(j, {p}), '{DECIMAL_REGEX}') "
        f"THEN TRY_CAST(trim(json_extract_string(j, {p})) AS DOUBLE) END AS {name}"
    )


def _strict_text(name: str) -> str:
    p = f"'$.{name}'"
    return (
        f"    CASE json_type(j, {p}) WHEN 'VARCHAR' THEN json_extract_string(j, {p}) WHEN 'NULL' THEN 'null' "
        f"WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(json_extract(j, {p}) AS VARCHAR) END AS \"{name}\""
    )


def _strict_number(name: str) -> str:
    p = f"'$.{name}'"
    return (
        f"    CASE WHEN json_type(j, {p}) IN {NUMBER_TYPES} THEN CAST(json_extract(j, {p}) AS DOUBLE) "
        f"WHEN json_type(j, {p}) = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, {p}) AS BOOLEAN) THEN 1.0 ELSE 0.0 END "
        f"WHEN json_type(j, {p}) = 'VARCHAR' THEN COALESCE(TRY_CAST(trim(json_extract_string(j, {p})) AS DOUBLE), 0.0) "
        f"ELSE 0.0 END AS {name}"
    )


def readings_ctes() -> str:
    text = (SQL_DIR / "readings.sql").read_text()
    lenient = ",\n".join([_lenient_text(n) for n in TEXT_FIELDS] + [_lenient_number(n) for n in NUMERIC_FIELDS])
    strict = ",\n".join([_strict_text(n) for n in TEXT_FIELDS] + [_strict_number(n) for n in NUMERIC_FIELDS])
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.replace("{lenient_fields}", lenient).replace("{strict_fields}", strict)


def load(name: str) -> str:
    """The DuckDB SQL of one job, shared decoding steps filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return text.replace("{readings}", readings_ctes())
