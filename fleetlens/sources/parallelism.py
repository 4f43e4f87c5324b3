"""Spreading an input that arrives as too few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, keys: tuple[str, ...], min_partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when its scan yields fewer splits than cores.

    A stored table of a few unsplittable files (one Parquet row group each) is read by a
    few tasks, and decoding is CPU-heavy.  Below ``min_partitions`` (default: the session's
    default parallelism) the rows are spread by a hash of ``keys``; a large input, which
    already has many splits, is returned unchanged and costs no extra shuffle.  Hashing on
    the record key also lets a later grouping on that key reuse the partitioning.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target, *keys)
