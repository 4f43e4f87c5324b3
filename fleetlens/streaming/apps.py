"""Entry points of the two consumer jobs.

Region consumer: four box bounds, then area speed statistics and the busiest locations
side by side from one topic; the process fails when either stream fails.

Vehicle consumer: per-vehicle speed statistics and per-vehicle top cells side by side
from one topic into their tables.

Positions consumer: a live table of where each unit was last seen.

Publisher: CSV exports arriving in a folder go to the topic, one message per data line.

Compaction: rewrites the keyed tables for faster reads, beside running consumers.

Run with ``python -m fleetlens.streaming.apps region|vehicle|positions|publish|compact ...`` (see ``--help``).
"""

from __future__ import annotations

import argparse
import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.geo import Box
from fleetlens.sinks.kafka import kafka_topic
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sinks.store import ResultStore, SourceStore
from fleetlens.sources.topic import DEFAULT_TOPIC, kafka_stream, topic_file_stream
from fleetlens.streaming import region as rs
from fleetlens.streaming import vehicle as vs
from fleetlens.streaming.common import StreamSettings, await_all
from fleetlens.streaming.csv_folder import refused_table
from fleetlens.streaming.merged import busiest_pairs, merged_stream, region_speeds
from fleetlens.streaming.positions import live_positions_stream, positions_table
from fleetlens.streaming.publish import publish_stream, topic_sender


@dataclass(frozen=True)
class AppPaths:
    """Where an app keeps its tables and checkpoints (a shared folder).

    With ``store_format``, results go to that data source instead of keyed tables; ``{table}`` in an option
    stands for the name of the result.
    """

    root: str
    store_format: str | None = None
    store_options: tuple[tuple[str, str], ...] = ()

    def store(self, name: str, make: Callable[[SparkSession, str], KeyedTable], spark: SparkSession) -> ResultStore:
        """The store of one result: the table that ``make`` describes, or its rows in the chosen source."""
        table = make(spark, self.table(name))
        if not self.store_format:
            return table
        options = {key: value.replace("{table}", name) for key, value in self.store_options}
        return SourceStore(self.store_format, options, tuple(table.schema.fieldNames()), table.key, table.order_by)

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def parse_box(args: list[str]) -> Box:
    """Exactly four numbers ``min_lat max_lat min_lon max_lon``; refuses anything else."""
    if len(args) != 4:
        raise ValueError(f"expected four box bounds (min_lat max_lat min_lon max_lon), got {len(args)}")
    try:
        values = [float(a) for a in args]
    except ValueError as err:
        raise ValueError(f"box bounds must be numbers: {args}") from err
    if not all(math.isfinite(v) for v in values):
        raise ValueError(f"box bounds must be finite: {args}")
    return Box(*values)


def start_region_consumer(
    envelope: DataFrame, box: Box, paths: AppPaths, trigger: dict | None = None, show: bool = False, replayed: bool = True
) -> list[StreamingQuery]:
    """Start both region analyses on one topic stream.

    A live Kafka read takes one query for each.  A ``replayed`` topic may repeat records; there one query
    reads and decodes each record once for both.
    """
    spark = envelope.sparkSession
    stats_store = paths.store("region_stats", rs.region_table, spark)
    top_store = paths.store("top_locations", rs.top_locations_table, spark)
    if replayed:
        settings = StreamSettings(paths.checkpoint("region"), trigger, "region", show)
        return [merged_stream(envelope, [region_speeds(spark, box, stats_store, settings), busiest_pairs(spark, top_store, settings)], settings)]
    stats = StreamSettings(paths.checkpoint("region_stats"), trigger, "region_stats", show)
    top = StreamSettings(paths.checkpoint("top_locations"), trigger, "top_locations", show)
    return [
        rs.region_speed_stream(envelope, box, stats_store, stats, replayed=False),
        rs.top_locations_stream(envelope, top_store, top, replayed=False),
    ]


def start_vehicle_consumer(
    envelope: DataFrame, paths: AppPaths, trigger: dict | None = None, delay: str = "3 minutes", show: bool = False
) -> list[StreamingQuery]:
    """Start both vehicle analyses on one topic stream."""
    spark = envelope.sparkSession
    stats = vs.vehicle_speed_stream(
        envelope,
        paths.store("vehicle_windows", vs.emitted_stats_table, spark),
        paths.store("vehicle_stats", vs.vehicle_table, spark),
        StreamSettings(paths.checkpoint("vehicle_stats"), trigger, "vehicle_stats", show),
        delay=delay,
    )
    top = vs.vehicle_top_locations_stream(
        envelope,
        paths.store("vehicle_top_windows", vs.emitted_text_table, spark),
        paths.store("vehicle_top_texts", vs.text_set_table, spark),
        StreamSettings(paths.checkpoint("vehicle_top"), trigger, "vehicle_top", show),
        delay=delay,
    )
    return [stats, top]


def start_positions_consumer(envelope: DataFrame, paths: AppPaths, trigger: dict | None = None, show: bool = False) -> StreamingQuery:
    """Start the live table of unit positions."""
    store = paths.store("live_positions", positions_table, envelope.sparkSession)
    return live_positions_stream(envelope, store, StreamSettings(paths.checkpoint("live_positions"), trigger, "live_positions", show))


def compact_tables(spark: SparkSession, paths: AppPaths) -> None:
    """Compact the tables whose rows are replaced; run it now and then beside the consumers.

    The others only gain rows, so rewriting them would save no reads.
    """
    for table in (rs.region_table(spark, paths.table("region_stats")), paths.store("vehicle_stats", vs.vehicle_table, spark)):
        if table.batches():
            table.compact()


def _source(spark: SparkSession, ns: argparse.Namespace) -> DataFrame:
    if ns.bootstrap_servers:
        return kafka_stream(spark, ns.bootstrap_servers, ns.topic, ns.starting_offsets)
    return topic_file_stream(spark, ns.topic_folder)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens.streaming.apps")
    parser.add_argument("app", choices=["region", "vehicle", "positions", "publish", "compact"])
    parser.add_argument("box", nargs="*", help="region: min_lat max_lat min_lon max_lon")
    parser.add_argument("--bootstrap-servers")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--topic-folder", help="read topic records from Parquet files instead of Kafka")
    parser.add_argument("--export-folder", help="publish: the folder CSV exports arrive in")
    parser.add_argument("--root", required=True, help="shared folder for tables and checkpoints")
    parser.add_argument("--store-format", help="write results to this data source instead of keyed tables")
    parser.add_argument("--store-option", action="append", default=[], metavar="KEY=VALUE", help="{table} stands for the result's name")
    parser.add_argument("--delay", default="3 minutes")
    parser.add_argument("--show", action="store_true")
    ns = parser.parse_args(argv)
    if any("=" not in option for option in ns.store_option):
        parser.error("--store-option takes KEY=VALUE")
    paths = AppPaths(ns.root.rstrip("/"), ns.store_format, tuple(tuple(o.split("=", 1)) for o in ns.store_option))
    if ns.app == "publish":
        if not (ns.bootstrap_servers and ns.export_folder):
            parser.error("publish needs --bootstrap-servers and --export-folder")
        spark = SparkSession.builder.appName("fleetlens-publish").getOrCreate()
        sender = topic_sender(kafka_topic(ns.bootstrap_servers, ns.topic), paths.store("failed_exports", refused_table, spark))
        q = publish_stream(spark, ns.export_folder, sender, StreamSettings(paths.checkpoint("publish")))
        await_all([q])
        return 0
    if ns.app == "compact":
        compact_tables(SparkSession.builder.appName("fleetlens-compact").getOrCreate(), paths)
        return 0
    if not ns.bootstrap_servers and not ns.topic_folder:
        parser.error("give --bootstrap-servers or --topic-folder")
    box = parse_box(ns.box) if ns.app == "region" else None
    spark = SparkSession.builder.appName(f"fleetlens-{ns.app}").getOrCreate()
    envelope = _source(spark, ns)
    if ns.app == "region":
        queries = start_region_consumer(envelope, box, paths, show=ns.show, replayed=not ns.bootstrap_servers)
    elif ns.app == "positions":
        queries = [start_positions_consumer(envelope, paths, show=ns.show)]
    else:
        queries = start_vehicle_consumer(envelope, paths, delay=ns.delay, show=ns.show)
    await_all(queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
