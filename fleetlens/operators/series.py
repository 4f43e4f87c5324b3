"""Running values and runs in long ordered series.

One series may hold a large part of all rows, such as the readings under an id that many devices share, so no
series is sorted as a whole: it is cut into blocks, the blocks are worked on side by side, and only one or
a few rows for each block are put in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "__block"


def fold_of_earlier(
    rows: DataFrame, keys: list[str], order: str, value: Column, fold: Callable, merge: Callable, width: int, name: str
) -> DataFrame:
    """``rows`` plus ``name``: ``value`` folded over the rows of the same ``keys`` with a smaller ``order``.

    Null where there is none.  ``order`` is a whole number, unique within the keys, which are not null;
    ``width`` is the number of steps in a block.  ``merge`` combines two folds, of which either may be null.
    """
    blocks = rows.withColumns({BLOCK: F.floor(F.col(order) / width), "__value": value})
    earlier_blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        blocks.groupBy(*keys, BLOCK).agg(fold("__value").alias("__whole"))
        .select(*keys, BLOCK, fold("__whole").over(earlier_blocks).alias("__carried"))
    )
    earlier = Window.partitionBy(*keys, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = blocks.join(carried, [*keys, BLOCK])
    return joined.select(*rows.columns, merge(F.col("__carried"), fold("__value").over(earlier)).alias(name))


def numbered(rows: DataFrame, keys: list[str], order: str, width: int, name: str = "number") -> DataFrame:
    """``rows`` plus their place in the order of their keys, from 0."""

    def added(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return fold_of_earlier(rows, keys, order, F.lit(1), F.sum, added, width, name)


def runs(points: DataFrame, keys: list[str], at: str, reach: int, width: int, folds: dict[str, Callable]) -> DataFrame:
    """The longest runs of points in which each lies at most ``reach`` after the one before.

    Returns ``keys, first, last`` and the columns named in ``folds``, each folded over the run.  ``at`` is a
    whole number, unique within the keys.  Runs are found within blocks of ``width`` steps and then joined
    where they touch, so what is put in order for one key grows with its span, not with its points.
    """

    def joined(parts: DataFrame, group: list[str]) -> DataFrame:
        order = Window.partitionBy(*group).orderBy("first")
        apart = F.coalesce(F.col("first") - F.lag("last").over(order) > reach, F.lit(True))
        run = F.sum(F.col("__apart").cast("long")).over(order)
        return parts.withColumn("__apart", apart).withColumn("__run", run).groupBy(*group, "__run").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), *[fold(c).alias(c) for c, fold in folds.items()]
        ).drop("__run")

    blocks = points.select(*keys, F.floor(F.col(at) / width).alias(BLOCK), F.col(at).alias("first"), F.col(at).alias("last"), *folds)
    return joined(joined(blocks, [*keys, BLOCK]).drop(BLOCK), keys)
