"""Turning topic message bytes into readings.

Two decoders exist because the two consumer jobs read the topic differently:

* :func:`decode_lenient` keeps every record and turns what it cannot read into nulls.
* :func:`decode_strict` keeps only messages that are JSON objects holding all ten reading
  keys, and coerces the values it finds (null or unreadable numbers become 0.0, booleans
  1.0 / 0.0, a null text becomes the text ``null``, an object or array in a text field
  becomes empty text).  :func:`strict_rejects` returns exactly the records it drops.

Both take rows carrying ``value`` (binary or string) and keep the other columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import DECIMAL_PATTERN, decimal_text_to_double
from fleetlens.schema import NUMERIC_FIELDS, READING_FIELDS, TEXT_FIELDS


def utf8_text(value: Column) -> Column:
    """Message bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# Follows the message when it is parsed, and is read only if the message was one whole JSON value.
END_KEY = "end of message"
# Only what the JSON standard allows.
JSON_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_fields(records: DataFrame, value_col: str, kind: str) -> DataFrame:
    """``records`` with ``__fields``: the ten reading fields of each message as ``kind``, in one struct.

    Null unless the message is a JSON object and nothing else.  The last value counts where a key is repeated.
    The parse sits in a one-element ``explode`` (a generator), so filters on the decoded fields stay above
    it instead of being copied into the scan, where each would parse the message again.
    """
    fields = ", ".join(f"`{name}`: {kind}" for name in READING_FIELDS)
    message = F.concat(F.lit('{"m":'), utf8_text(F.col(value_col)), F.lit(f',"{END_KEY}":1}}'))
    parsed = F.from_json(message, f"m struct<{fields}>, `{END_KEY}` string", JSON_ONLY)
    return records.select("*", F.explode(F.array(parsed)).alias("__parsed")).select(
        *records.columns, F.when(F.col("__parsed")[END_KEY].isNotNull(), F.col("__parsed.m")).alias("__fields")
    )


def decode_lenient(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Every record with the ten reading fields; unreadable fields (or messages) give nulls."""
    keep = [c for c in records.columns if c != value_col]
    fields = F.col("__fields")
    return with_fields(records, value_col, "string").select(
        *keep,
        *[fields[name].alias(name) for name in TEXT_FIELDS],
        *[decimal_text_to_double(fields[name]).alias(name) for name in NUMERIC_FIELDS],
    )


def _complete(fields: Column) -> Column:
    """Whether a message holds all ten keys, null values included."""
    return F.coalesce(reduce(lambda a, b: a & b, [fields[name].isNotNull() for name in READING_FIELDS]), F.lit(False))


def _strict_text(field: Column, name: str, message: Column) -> Column:
    as_text = F.try_variant_get(field, "$", "string")
    # The value's type is looked at (a costlier step) only when the text could come from
    # an object or array (it starts with a bracket) or from a number (it starts with a
    # digit or minus sign), since a string may look like either.
    maybe_nested = as_text.startswith("{") | as_text.startswith("[")
    maybe_number = as_text.rlike(r"^-?[0-9]")
    kind = F.schema_of_variant(field)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    # A number is written as in the message (100.0 stays 100.0; the variant would drop the
    # fraction digits), read again from the message text only in this rare case.
    number_text = F.get_json_object(message, f"$.{name}")
    return (
        F.when(maybe_nested & nested, F.lit(""))
        .when(maybe_number & (kind != F.lit("STRING")), number_text)
        .otherwise(F.coalesce(as_text, F.lit("null")))
        .alias(name)
    )


# Besides decimal numbers, a text may hold these special values in these spellings.
STRICT_SPECIAL = r"^\s*[+-]?(?:NaN|Infinity)\s*$"


def _strict_number(field: Column, name: str) -> Column:
    as_text = F.try_variant_get(field, "$", "string")
    true = (as_text == "true") & (F.schema_of_variant(field) == "BOOLEAN")
    value = (
        F.when(as_text.rlike(DECIMAL_PATTERN), as_text.try_cast("double"))
        .when(true, F.lit(1.0))
        .when(as_text.rlike(STRICT_SPECIAL), as_text.try_cast("double"))
    )
    return F.coalesce(value, F.lit(0.0)).alias(name)


def strict_flagged(records: DataFrame, value_col: str = "value", flag: str = "strict_ok") -> DataFrame:
    """Every record with its strictly decoded fields and a ``flag`` column telling whether
    the message holds all ten reading keys (the fields of unflagged rows mean nothing)."""
    keep = [c for c in records.columns if c != value_col]
    fields, message = F.col("__fields"), utf8_text(F.col(value_col))
    return with_fields(records, value_col, "variant").select(
        *keep,
        *[_strict_text(fields[name], name, message) for name in TEXT_FIELDS],
        *[_strict_number(fields[name], name) for name in NUMERIC_FIELDS],
        _complete(fields).alias(flag),
    )


def decode_strict(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Records whose message holds all ten reading keys, as typed readings."""
    return strict_flagged(records, value_col, "__ok").where(F.col("__ok")).drop("__ok")


def strict_rejects(records: DataFrame, value_col: str = "value") -> DataFrame:
    """The records :func:`decode_strict` drops, with the message as UTF-8 text."""
    keep = [c for c in records.columns if c != value_col]
    return (
        with_fields(records, value_col, "variant")
        .where(~_complete(F.col("__fields")))
        .select(*keep, utf8_text(F.col(value_col)).alias(value_col))
    )
