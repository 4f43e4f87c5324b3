"""A keyed result table on a shared file system, written batch by batch.

Each write lands in ``batches/batch=N`` and overwrites that folder, so a replayed stream
batch (same N) leaves the table unchanged.  Reading resolves every key to the row of its
latest write: greatest batch, then the greatest ``order_by`` values within a batch (with ``order_first``,
the greatest ``order_by`` values of all batches).  That
gives upsert semantics (a new row replaces the old row of its key, never adds to it)
without a table format that supports MERGE.

:meth:`compact` writes the resolved table up to batch N into a fresh folder below
``compacted``.  A compaction counts once Spark has marked it finished; reads then start from the
newest one and read only the batches after it.  Nothing is deleted: older folders stay for readers
that may be using them and for the full :meth:`history`.

``base`` names an existing table of the same columns, which counts as written before every batch
and is never copied.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch"


@dataclass
class KeyedTable:
    """Rows of ``schema`` keyed on ``key``; on a key clash the newest write wins."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: tuple[str, ...]
    order_by: tuple[str, ...] = field(default_factory=tuple)
    base: str | None = None
    order_first: bool = False

    @property
    def batches_path(self) -> str:
        return f"{self.path}/batches"

    @property
    def compacted_path(self) -> str:
        return f"{self.path}/compacted"

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        """Numbers of the ``prefix=N`` sub-folders of ``folder`` (a small listing)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(folder)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{prefix}="):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def batches(self) -> list[int]:
        """Batch numbers written so far."""
        return self._numbers(self.batches_path, BATCH_COL)

    def _finished(self) -> dict[int, str]:
        """For each batch compacted up to, the folder of a finished compaction."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(f"{self.compacted_path}/upto=*/_SUCCESS")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folders = [status.getPath().getParent() for status in fs.globStatus(hpath) or []]
        return {int(f.getName().split("=")[1].split("-")[0]): f.toString() for f in folders}

    def compactions(self) -> list[int]:
        """Batch numbers up to which the table has been compacted."""
        return sorted(self._finished())

    def write(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as batch ``batch``, replacing any earlier attempt at that batch."""
        self._conform(df).write.mode("overwrite").parquet(f"{self.batches_path}/{BATCH_COL}={batch}")

    def append_next(self, df: DataFrame) -> int:
        """Write ``df`` as a new batch after the existing ones; returns its number."""
        existing = self.batches()
        batch = (existing[-1] + 1) if existing else 0
        self.write(df, batch)
        return batch

    def _with_batch_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(BATCH_COL, T.IntegerType())])

    def history(self) -> DataFrame:
        """Every row ever written, with its ``batch`` number."""
        if not self.batches():
            return self.spark.createDataFrame([], self._with_batch_schema())
        return self.spark.read.schema(self._with_batch_schema()).parquet(self.batches_path)

    def _rows_since_compaction(self, upto: int | None = None) -> DataFrame:
        """The newest finished compaction (as batch ``N``), or the base table, and only the batches
        after it, up to ``upto``."""
        finished = {n: path for n, path in self._finished().items() if upto is None or n <= upto}
        start = max(finished, default=-1)
        later = [n for n in self.batches() if n > start and (upto is None or n <= upto)]
        rows = self.spark.createDataFrame([], self._with_batch_schema())
        if later:
            paths = [f"{self.batches_path}/{BATCH_COL}={n}" for n in later]
            rows = self.spark.read.schema(self._with_batch_schema()).option("basePath", self.batches_path).parquet(*paths)
        before = finished.get(start, self.base)
        if not before:
            return rows
        return self._conform(self.spark.read.parquet(before)).withColumn(BATCH_COL, F.lit(start)).unionByName(rows)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        value_cols = [f.name for f in self.schema.fields if f.name not in self.key]
        if not value_cols:
            return rows.select(*self.key).distinct()
        order = [*self.order_by, BATCH_COL] if self.order_first else [BATCH_COL, *self.order_by]
        latest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("__v"))
        return latest.select(*self.key, *[F.col(f"__v.{c}").alias(c) for c in value_cols]).select(
            *[f.name for f in self.schema.fields]
        )

    def written_in(self, batch: int) -> DataFrame:
        """The rows that one batch wrote; none if there is no such batch."""
        if batch not in self.batches():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.batches_path}/{BATCH_COL}={batch}")

    def read(self, upto: int | None = None) -> DataFrame:
        """The table: one row per key, that of the latest write (up to batch ``upto``).

        A grouped ``max_by`` is a partial-then-final aggregate, so a key rewritten in many
        batches is reduced inside each task before the shuffle.
        """
        return self._resolve(self._rows_since_compaction(upto))

    def compact(self, upto: int | None = None) -> int:
        """Write the table as resolved up to batch ``upto`` (default: the latest) and return
        that number.  Compacting the same batch again rewrites the same rows."""
        written = self.batches()
        if not written:
            raise ValueError("nothing to compact")
        upto = written[-1] if upto is None else upto
        resolved = self._resolve(self._rows_since_compaction(upto))
        resolved.write.parquet(f"{self.compacted_path}/upto={upto}-{uuid.uuid4().hex[:12]}")
        return upto


def upsert(table: KeyedTable, new_rows: DataFrame) -> DataFrame:
    """Write ``new_rows`` into ``table`` as its next batch and return the resolved table."""
    table.append_next(new_rows)
    return table.read()
