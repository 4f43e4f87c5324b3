"""Result stores, live positions, quarantine tables, publishing and shown batches; all rows are made up."""

import json

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geo import Box
from fleetlens.plans import jobs
from fleetlens.plans.publish import publish_exports
from fleetlens.sinks.kafka import Topic
from fleetlens.sinks.quarantine import name_refused_files
from fleetlens.sinks.store import SourceStore
from fleetlens.sources.topic import topic_file_stream
from fleetlens.streaming import region as rs
from fleetlens.streaming.apps import AppPaths
from fleetlens.streaming.common import StreamSettings
from fleetlens.streaming.positions import live_positions_stream, positions_table
from fleetlens.streaming.vehicle import vehicle_table
from tests.conftest import tables
from tests.messages import frame, reading, record

BOX = Box(39.0, 40.0, -105.0, -104.0)
NOW = {"availableNow": True}
EXPORT = [("a.csv", 1, "head"), ("a.csv", 2, "t,u,car,1,2,3,4,5,6,7"), ("a.csv", 3, "bad"), ("a.csv", 4, "t,u,car,1,2,3,4,5,6,7"), ("b.csv", 1, "head"), ("b.csv", 2, "t,v,car,1,2,3,4,5,6,7")]


def test_any_format_can_store_area_statistics(spark, scratch, capfd):
    store = SourceStore("json", {"path": f"{scratch}/store", "compression": "gzip"})
    for offset, second in enumerate([1, 2, 30]):
        frame(spark, [record(reading(speed_kmh=10.0 * offset), second, offset)]).write.mode("append").parquet(f"{scratch}/in")
        settings = StreamSettings(f"{scratch}/ckpt", NOW, show=True)
        rs.region_speed_stream(topic_file_stream(spark, f"{scratch}/in"), BOX, store, settings).awaitTermination()
    stored = spark.read.schema("start timestamp, end timestamp, mean_speed double, count_speed long").json(f"{scratch}/store")
    assert stored.count() == 3
    assert sorted((r["count_speed"], r["mean_speed"]) for r in rs.fullest_windows(stored).collect()) == [(1, 20.0), (2, 5.0)]


def test_batches_are_shown_whole(spark, capsys):
    from fleetlens.sinks.console import show_batch

    show_batch(spark.range(50), 3)
    assert capsys.readouterr().out.split("\n") == ["-- batch 3: id", *map(str, range(50)), ""]


def test_apps_write_to_the_chosen_store(spark):
    paths = AppPaths("/root-folder", "some.keyed.source", (("keyspace", "fleet"), ("table", "{table}")))
    store = paths.store("vehicle_stats", vehicle_table, spark)
    assert (store.format, store.options) == ("some.keyed.source", {"keyspace": "fleet", "table": "vehicle_stats"})
    assert store.columns[0] == "id" and store.key == ("id",) and store.order_by == ("start",)
    assert AppPaths("/root-folder").store("vehicle_stats", vehicle_table, spark).path == "/root-folder/tables/vehicle_stats"


def test_late_and_replayed_records_never_set_a_position_back(spark, scratch):
    table = positions_table(spark, f"{scratch}/table")

    def seen(minute, offset, second, **change):
        return record(reading(timestamp=f"2024-01-01 00:{minute:02}:00", **change), second, offset)

    batches = [[seen(5, 0, 1), seen(4, 1, 2)], [seen(3, 2, 3), seen(5, 0, 1), seen(9, 3, 4, latitude=0.0, longitude=0.0)], [seen(5, 4, 1, speed_kmh=None)], [seen(5, 0, 1)]]
    for batch in batches:
        frame(spark, batch).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        settings = StreamSettings(f"{scratch}/ckpt", NOW, compact_every=2)
        live_positions_stream(topic_file_stream(spark, f"{scratch}/in"), table, settings).awaitTermination()
        last = table.read().collect()
        assert [r["reading_time"].minute for r in last] == [5]
    assert (last[0]["offset"], last[0]["speed_kmh"]) == (4, None) and table.compactions()


def test_refused_exports_are_named_in_a_table(spark, scratch):
    lines = spark.createDataFrame(EXPORT, "file_name string, line_no long, line string")
    assert [tuple(r) for r in name_refused_files(lines, f"{scratch}/refused").collect()] == [("a.csv", 3, 1)]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        name_refused_files(lines, f"{scratch}/refused")


def test_publishing_sends_the_messages_and_reports_failed_exports(spark, scratch):
    lines = spark.createDataFrame(EXPORT, "file_name string, line_no long, line string")
    publish_exports(lines, Topic("parquet", {"path": f"{scratch}/topic"}), F.timestamp_seconds(F.lit(9)), f"{scratch}/failed")
    sent = [(r["key"], json.loads(bytes(r["value"]))) for r in spark.read.parquet(f"{scratch}/topic").collect()]
    assert sorted((key, m["id"], m["ts"]) for key, m in sent) == [(None, "u", 9), (None, "v", 9)]
    assert [r["file_name"] for r in spark.read.parquet(f"{scratch}/failed").collect()] == ["a.csv"]


@pytest.mark.parametrize("job, argument", [
    ("strict_rejects", "quarantine"), ("csv_bad_lines", "quarantine"), ("csv_scan", "refused"), ("readings_publish", "report"), ("reading_history", "path"),
])
def test_jobs_write_their_tables(spark, scratch, job, argument):
    getattr(jobs, job)(spark, tables("sf0.001"), **{argument: f"{scratch}/{job}"})
    assert spark.read.parquet(f"{scratch}/{job}").count() > 0
