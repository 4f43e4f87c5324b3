"""Text-to-number rules, as JVM-side column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional fraction (or a point and
# digits), optional exponent; surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"

# The same, or one of the special values nan, inf, infinity in any case.
NUMBER_OR_SPECIAL_PATTERN = (
    r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"
)


def decimal_text_to_double(text: Column) -> Column:
    """The value of a plain decimal number text, else null (NaN and Infinity give null)."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_number_text(text: Column) -> Column:
    """True when the text is a decimal number or nan / inf / infinity (any case, signed)."""
    return F.coalesce(text.rlike(NUMBER_OR_SPECIAL_PATTERN), F.lit(False))


def number_text_to_double(text: Column) -> Column:
    """The value of a text accepted by :func:`is_number_text`, else null."""
    word = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    unsigned = F.regexp_replace(word, r"^[+-]", "")
    negative = word.startswith("-")
    special = (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(negative, F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(~is_number_text(text), F.lit(None).cast("double"))
        .when(unsigned.isin("nan", "inf", "infinity"), special)
        .otherwise(text.try_cast("double"))
    )
