"""Where result streams write: a keyed table, or any store that Spark has a data source for."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ResultStore(Protocol):
    """Takes the result rows of each batch; the same batch may come again after a restart."""

    def write(self, df: DataFrame, batch: int) -> None: ...


def newest_per_key(rows: DataFrame, key: tuple[str, ...], order_by: tuple[str, ...]) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order_by`` values."""
    whole = F.struct(*[F.col(c) for c in rows.columns])
    newest = rows.groupBy(*key).agg(F.max_by(whole, F.struct(*order_by)).alias("__row"))
    return newest.select(*[F.col(f"__row.{c}").alias(c) for c in rows.columns])


@dataclass(frozen=True)
class SourceStore:
    """A store named by the format and options of its data source, which are passed on unchanged.

    Every batch is appended.  A store that is keyed itself, such as a Cassandra table, then keeps the newest row
    of each key; any other keeps all rows.  ``columns`` picks what is written.  With ``order_by``, a batch
    holds one row per ``key``, as a keyed store would keep any one of several.
    """

    format: str
    options: dict[str, str] = field(default_factory=dict)
    columns: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, batch: int) -> None:
        rows = newest_per_key(df, self.key, self.order_by) if self.order_by else df
        rows.select(*(self.columns or rows.columns)).write.format(self.format).options(**self.options).mode("append").save()
