"""Written intermediate tables and table access shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_path, written


def others_aside(docs: DataFrame, change: Callable[[DataFrame], DataFrame], own: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """``change`` applied to the columns ``own`` of ``docs``; all others come back unchanged, whatever their names."""
    others = [c for c in docs.columns if c not in own]
    packed = docs.select(*own, F.struct(*[docs[f"`{c}`"] for c in others]).alias("__others")) if others else docs
    return change(packed).select(*[F.col(c) if c in own else F.col("__others").getField(c).alias(c) for c in docs.columns])


def written_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like :func:`~fleetlens.session.written`, in one bucket of ``key`` for each shuffle partition.

    Grouping or joining the result on ``key`` then needs no shuffle of its rows.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entry = f"{name}_{uuid.uuid4().hex}".replace("-", "_")
    df.write.bucketBy(buckets, key).saveAsTable(entry, format="parquet", path=scratch_path(spark, name))
    stored = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")  # forgets the name; the files stay, as they do for any table with a path
    return stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
