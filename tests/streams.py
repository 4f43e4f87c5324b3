"""Feeding a topic archive to a stream in portions, restarting between them (test helper)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.streaming.common import end_marker


def portions(messages: DataFrame, count: int) -> list[DataFrame]:
    """Split records into ``count`` portions that keep offset order within each partition
    and stay aligned in time across partitions.

    The record-time span is cut into ``count`` equal buckets; in each partition, portion k
    starts at the smallest offset whose record falls in bucket k (or later).  A late record
    stays behind its lower offsets, in the portion those offsets are in.  Only one row per
    partition and bucket is aggregated, so no partition is gathered into one task.
    """
    lo, hi = messages.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
    bucket = F.least(
        F.floor((F.unix_micros("timestamp") - F.lit(lo)) * count / F.lit(hi - lo + 1)), F.lit(count - 1)
    )
    starts = (
        messages.groupBy("partition", bucket.alias("__bucket"))
        .agg(F.min("offset").alias("__start"))
        .where(F.col("__bucket") > 0)
        .groupBy("partition")
        .agg(F.collect_list("__start").alias("__starts"))
    )
    tagged = messages.join(starts, "partition", "left").withColumn(
        "__portion",
        F.least(
            F.coalesce(F.size(F.filter("__starts", lambda s: s <= F.col("offset"))), F.lit(0)),
            F.lit(count - 1),
        ),
    )
    return [tagged.where(F.col("__portion") == i).drop("__portion", "__starts") for i in range(count)]


def feed(spark, messages: DataFrame, folder: str, start, count: int = 3, end: bool = False):
    """Append each portion to ``folder`` and run ``start()`` (an availableNow query) after each."""
    parts = portions(messages, count)
    if end:
        parts += [end_marker(spark, 0), end_marker(spark, 1)]
    queries = []
    for part in parts:
        part.coalesce(2).write.mode("append").parquet(folder)
        q = start()
        q.awaitTermination()
        assert q.exception() is None, q.exception()
        queries.append(q)
    return queries
