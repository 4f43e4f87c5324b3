"""Several analyses from one read of a topic that may repeat records.

Each batch is reduced to the records that no earlier batch held, decoded once, and handed to every analysis,
which merges its partial figures into those of earlier batches.  What is remembered of the records
themselves are ranges of offsets, so it grows with the gaps in them, not with their number.

All tables hold one folder for each batch and a batch reads only earlier ones, so a batch that is run again after
a crash changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.decode import decode_lenient, decode_strict
from fleetlens.functions.geo import Box
from fleetlens.functions.stats import SPEED_PARTS, merged_parts, speed_figures, speed_parts
from fleetlens.operators.filters import bbox_filter, speed_cap
from fleetlens.operators.locations import TOP_PAIRS, location_freq, top_locations
from fleetlens.operators.region import REGION_COLUMNS, REGION_NAMES, area_membership
from fleetlens.operators.series import fold_of_earlier, runs
from fleetlens.operators.vehicle import VEHICLE_COLUMNS, VEHICLE_NAMES
from fleetlens.operators.windows import flatten_window, tumbling
from fleetlens.schema import RECORD_KEY, REGION_STATS, TOP_LOCATIONS
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sinks.store import ResultStore
from fleetlens.sources.topic import one_per_record, topic_records
from fleetlens.streaming.common import StreamSettings, start, store_writer

OFFSETS_IN_BLOCK = 1 << 16
RANGES = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
WINDOW = [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]

#: Takes the new readings of a batch, and its number.
Analysis = Callable[[DataFrame, int], None]


class SeenOffsets:
    """The records that a stream has had, as ranges of offsets for each topic partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, RANGES, ("partition", "first"))

    def before(self, batch: int) -> DataFrame:
        return self.table.written_in(batch - 1)

    def new(self, readings: DataFrame, batch: int) -> DataFrame:
        """Those of ``readings``, which has one row per record, that no batch before ``batch`` held.

        Ranges and records are put in one order, in which the last range that began before a record tells
        whether it is covered.
        """
        begins = self.before(batch).select("partition", (F.col("first") * 2).alias("at"), "last")
        rows = readings.withColumn("at", F.col("offset") * 2 + 1).unionByName(begins, allowMissingColumns=True)
        known = fold_of_earlier(rows, ["partition"], "at", F.col("last"), F.max, F.greatest, 2 * OFFSETS_IN_BLOCK, "until")
        fresh = F.coalesce(F.col("until") < F.col("offset"), F.lit(True))
        return known.where(F.col("offset").isNotNull() & fresh).select(*readings.columns)

    def add(self, records: DataFrame, batch: int) -> None:
        """Remember ``records``: ranges that touch or overlap become one."""
        own = runs(records.select(*RECORD_KEY).distinct(), ["partition"], "offset", 1, OFFSETS_IN_BLOCK, {})
        order = Window.partitionBy("partition").orderBy("first", "last")
        reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.coalesce(F.col("first") - reached > 1, F.lit(True))
        ranges = self.before(batch).unionByName(own).withColumn("apart", apart)
        ranges = ranges.withColumn("range", F.sum(F.col("apart").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        self.table.write(ranges.groupBy("partition", "range").agg(F.min("first").alias("first"), F.max("last").alias("last")), batch)


def merged(table: KeyedTable, partial: DataFrame, folds: list, batch: int) -> DataFrame:
    """Merge partial rows into the table's rows of the same keys; returns the rows that changed."""
    span = partial.agg(*[F.unix_micros(bound("start")) for bound in (F.min, F.max)]).first()
    known = table.read(batch - 1).where(F.col("start").between(*[F.timestamp_micros(F.lit(x).cast("long")) for x in span]))
    both = known.withColumn("changed", F.lit(False)).unionByName(partial.withColumn("changed", F.lit(True)))
    rows = both.groupBy(*table.key).agg(*folds, F.max("changed").alias("changed"))
    table.write(rows.where("changed"), batch)
    return table.written_in(batch)


def speeds(
    spark: SparkSession, name: str, keys: dict[str, T.DataType], kept: Callable[[DataFrame], DataFrame], store: ResultStore,
    settings: StreamSettings, names: dict[str, str], columns: tuple[str, ...],
) -> Analysis:
    """Speed statistics per 10 second window and ``keys`` of the readings that ``kept`` returns.

    The changed rows of each batch go to ``store``, with the figures and columns as named.
    """
    schema = T.StructType([T.StructField(k, kind) for k, kind in keys.items()] + WINDOW + SPEED_PARTS)
    table = KeyedTable(spark, f"{settings.checkpoint}/merged/{name}", schema, (*keys, "start", "end"))
    write = store_writer([store], settings)

    def analyse(readings: DataFrame, batch: int) -> None:
        parts = kept(readings).groupBy(*keys, tumbling("ingest_ts", "10 seconds").alias("window")).agg(*speed_parts(F.col("speed_kmh")))
        changed = merged(table, parts.select(*keys, *flatten_window(), *[f.name for f in SPEED_PARTS]), merged_parts(), batch)
        write(changed.select(*keys, "start", "end", *speed_figures(names)).select(*columns), batch)

    return analyse


def region_speeds(spark: SparkSession, box: Box, store: ResultStore, settings: StreamSettings) -> Analysis:
    """Area speed statistics inside one box."""
    return speeds(spark, "region_speeds", {}, lambda r: bbox_filter(r, box), store, settings, REGION_NAMES, REGION_COLUMNS)


def area_speeds(spark: SparkSession, areas: DataFrame, store: ResultStore, settings: StreamSettings) -> Analysis:
    """Speed statistics of every watch area."""
    columns = ("area_id", *REGION_COLUMNS)
    return speeds(spark, "area_speeds", {"area_id": T.LongType()}, lambda r: area_membership(r, areas), store, settings, REGION_NAMES, columns)


def area_table(spark: SparkSession, path: str) -> KeyedTable:
    """The speed table of all watch areas, keyed on area and window."""
    return KeyedTable(spark, path, T.StructType([T.StructField("area_id", T.LongType()), *REGION_STATS.fields]), ("area_id", "start", "end"))


def vehicle_speeds(spark: SparkSession, store: ResultStore, settings: StreamSettings) -> Analysis:
    """Speed statistics of every vehicle, from strictly decoded readings."""
    return speeds(spark, "vehicle_speeds", {"id": T.StringType()}, lambda r: r, store, settings, VEHICLE_NAMES, VEHICLE_COLUMNS)


def busiest_pairs(spark: SparkSession, store: ResultStore, settings: StreamSettings, n: int = TOP_PAIRS) -> Analysis:
    """The ``n`` busiest pairs of window and cell since the start, written whole after every batch.

    Counts only grow, so the new top is among the old one and the pairs that the batch changed.
    """
    root = f"{settings.checkpoint}/merged"
    keys = ("start", "end", "latitude", "longitude")
    counts, top = (KeyedTable(spark, f"{root}/{name}", TOP_LOCATIONS, keys) for name in ("pairs", "top_pairs"))
    write = store_writer([store], settings)

    def analyse(readings: DataFrame, batch: int) -> None:
        changed = merged(counts, location_freq(readings), [F.sum("freq").alias("freq")], batch)
        both = top.written_in(batch - 1).unionByName(changed)
        top.write(top_locations(both.groupBy(*keys).agg(F.max("freq").alias("freq")), n), batch)
        write(top.written_in(batch), batch)

    return analyse


def positions_and_speeds(records: DataFrame) -> DataFrame:
    """Leniently decoded readings under the speed cap, as area statistics and location counts use them."""
    return speed_cap(decode_lenient(records)).select(*RECORD_KEY, "ingest_ts", "latitude", "longitude", "speed_kmh")


def unit_speeds(records: DataFrame) -> DataFrame:
    """Strictly decoded readings, as vehicle statistics use them."""
    return decode_strict(records).select(*RECORD_KEY, "ingest_ts", "id", "speed_kmh")


def merged_stream(
    envelope: DataFrame, analyses: list[Analysis], settings: StreamSettings, decode: Callable[[DataFrame], DataFrame] = positions_and_speeds
) -> StreamingQuery:
    """Run ``analyses`` on one read of the topic, each record decoded and counted once."""
    spark = envelope.sparkSession
    seen = SeenOffsets(spark, f"{settings.checkpoint}/merged/seen")

    def on_batch(batch: DataFrame, number: int) -> None:
        records = batch.persist()
        fresh = seen.new(one_per_record(decode(records)), number).persist()
        for analyse in analyses:
            analyse(fresh, number)
        seen.add(records, number)
        fresh.unpersist()
        records.unpersist()

    return start(topic_records(envelope), "append", on_batch, settings)
