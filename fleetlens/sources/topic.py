"""The vehicle topic as a DataFrame of records.

A record is identified by ``(partition, offset)``.  A live Kafka read never repeats one,
but an archive or a replayed copy of the topic can hold the same record twice, so jobs
collapse copies with :func:`one_per_record`; streams use :mod:`fleetlens.streaming.merged`.  Decode first and collapse afterwards: the shuffle
then carries the few decoded columns instead of whole message bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.decode import utf8_text
from fleetlens.schema import RECORD_KEY, TOPIC_ENVELOPE

DEFAULT_TOPIC = "vehicle_positions"


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """A stored copy of the topic: Parquet with the columns a Kafka source delivers."""
    return spark.read.parquet(path)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one topic by name; a new query starts at the latest offset.

    Needs the Spark Kafka connector on the classpath.  Extra ``options`` (security,
    ``maxOffsetsPerTrigger`` ...) are passed through unchanged.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def topic_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of topic records arriving as Parquet files in a folder (each file read once)."""
    reader = spark.readStream.schema(TOPIC_ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def topic_records(envelope: DataFrame) -> DataFrame:
    """Records as ``partition, offset, ingest_ts, value``; ``ingest_ts`` is the record time."""
    return envelope.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("ingest_ts"),
        F.col("value"),
    )


def topic_text_records(envelope: DataFrame) -> DataFrame:
    """Records as ``partition, offset, ingest_ts, value`` with the value as UTF-8 text."""
    return topic_records(envelope).withColumn("value", utf8_text(F.col("value")))


FIXED_WIDTH = (T.BooleanType, T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.TimestampType,
               T.DateType, T.ShortType, T.ByteType)


def one_per_record(df: DataFrame) -> DataFrame:
    """Collapse copies of the same record (equal partition and offset) in a batch.

    Copies are identical rows, so the record key and the variable-width columns (texts,
    bytes) are grouped on and the fixed-width values taken from the first copy.  That
    keeps the hash-based aggregate (a text in an aggregation buffer would force a sort),
    with partial collapsing in every task before the shuffle.  Project the columns a job
    needs first: every column of ``df`` travels through the shuffle.
    """
    fixed = [
        f.name for f in df.schema.fields if f.name not in RECORD_KEY and isinstance(f.dataType, FIXED_WIDTH)
    ]
    keys = [c for c in df.columns if c not in fixed]
    if not fixed:
        return df.distinct()
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in fixed]).select(*df.columns)
