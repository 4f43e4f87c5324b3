"""Speed statistics as built-in aggregate expressions (partial + final, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact-sum type for the mean: values with up to 6 decimals and 12 integer digits sum
# without rounding, so the mean does not depend on summation order or partitioning.
EXACT_SUM_TYPE = "decimal(18,6)"


def exact_mean(x: Column) -> Column:
    """Arithmetic mean that is independent of row order.

    Sums as a decimal when every value survives the conversion unchanged; otherwise (more decimals,
    NaN, infinities, huge magnitudes) it is the plain double average.
    """
    as_decimal = x.try_cast(EXACT_SUM_TYPE)
    exact = F.try_divide(F.sum(as_decimal).cast("double"), F.count(x))
    unchanged = F.count_if(as_decimal.cast("double") == x)
    return F.when(unchanged == F.count(x), exact).otherwise(F.avg(x))


def speed_aggregates(speed: Column, names: dict[str, str]) -> list[Column]:
    """Mean, minimum, maximum and count of a speed column; a NaN makes all three NaN.

    ``names`` maps ``mean``, ``min``, ``max``, ``count`` to output column names.
    """
    top = F.max(speed)
    return [
        exact_mean(speed).alias(names["mean"]),
        F.when(F.isnan(top), F.lit(float("nan"))).otherwise(F.min(speed)).alias(names["min"]),
        top.alias(names["max"]),
        F.count(speed).alias(names["count"]),
    ]


# Figures of a group of speeds from which those of a union of groups follow.
SPEED_PARTS = [
    T.StructField("exact_sum", T.DecimalType(38, 6)), T.StructField("plain_sum", T.DoubleType()), T.StructField("exact", T.LongType()),
    T.StructField("least", T.DoubleType()), T.StructField("most", T.DoubleType()), T.StructField("n", T.LongType()),
]


def speed_parts(speed: Column) -> list[Column]:
    """The partial figures of a speed column, named as in SPEED_PARTS."""
    as_decimal = speed.try_cast(EXACT_SUM_TYPE)
    return [
        F.sum(as_decimal).cast("decimal(38,6)").alias("exact_sum"), F.sum(speed).alias("plain_sum"),
        F.count_if(as_decimal.cast("double") == speed).alias("exact"), F.min(speed).alias("least"), F.max(speed).alias("most"), F.count(speed).alias("n"),
    ]


def merged_parts() -> list[Column]:
    """Aggregates that merge rows of partial figures."""
    folds = {"least": F.min, "most": F.max}
    return [folds.get(f.name, F.sum)(f.name).cast(f.dataType).alias(f.name) for f in SPEED_PARTS]


def speed_figures(names: dict[str, str]) -> list[Column]:
    """What :func:`speed_aggregates` gives, from partial figures."""
    count, top = F.col("n"), F.col("most")
    mean = F.when(F.col("exact") == count, F.try_divide(F.col("exact_sum").cast("double"), count)).otherwise(F.try_divide(F.col("plain_sum"), count))
    return [
        mean.alias(names["mean"]), F.when(F.isnan(top), F.lit(float("nan"))).otherwise(F.col("least")).alias(names["min"]),
        top.alias(names["max"]), count.alias(names["count"]),
    ]
