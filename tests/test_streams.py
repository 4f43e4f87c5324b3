"""Streams equal the batch jobs over the same records, across restarts and replays."""


import pytest

from fleetlens.functions.geo import Box
from fleetlens.operators.locations import top_of_window_tops
from fleetlens.plans import jobs
from fleetlens.plans.inputs import area_box
from fleetlens.plans.result_check import compare
from fleetlens.sources.topic import topic_file_stream
from fleetlens.streaming import csv_folder
from fleetlens.streaming import region as rs
from fleetlens.streaming import vehicle as vs
from fleetlens.streaming.common import StreamSettings, await_all, dropped_rows_report, rows_dropped_by_watermark
from tests.conftest import tables
from tests.messages import frame, reading, record
from tests.streams import feed

NOW = {"availableNow": True}
SF = "sf0.001"


@pytest.fixture(scope="module")
def archive(spark):
    return spark.read.parquet(f"{tables(SF)}/vehicle_messages.parquet")


def same(result, expected):
    problems = compare(result, expected)
    assert not problems, problems


def test_region_stream_equals_batch_across_restarts(spark, archive, scratch):
    box = area_box(spark, tables(SF))
    table = rs.region_table(spark, f"{scratch}/table")
    settings = StreamSettings(f"{scratch}/ckpt", NOW, compact_every=3)
    feed(spark, archive, f"{scratch}/in",
         lambda: rs.region_speed_stream(topic_file_stream(spark, f"{scratch}/in", 1), box, table, settings), count=4)
    assert table.compactions()
    same(table.read(), jobs.region_speed_stats(spark, tables(SF)))


def test_replayed_batch_leaves_table_unchanged(spark, scratch):
    table = rs.region_table(spark, f"{scratch}/table")
    rows = jobs.region_speed_stats(spark, tables(SF))
    table.write(rows, 0)
    before = (table.read().columns, [tuple(r) for r in table.read().collect()])
    table.write(rows, 0)
    assert compare(table.read(), before) == []
    assert table.batches() == [0]


def test_top_locations_streams_equal_batch(spark, archive, scratch):
    expected = jobs.top_locations(spark, tables(SF))
    table = rs.top_locations_table(spark, f"{scratch}/top")
    feed(spark, archive, f"{scratch}/in", lambda: rs.top_locations_stream(
        topic_file_stream(spark, f"{scratch}/in", 1), table, StreamSettings(f"{scratch}/ckpt", NOW)))
    same(rs.latest_snapshot(table), expected)
    tops = rs.window_tops_table(spark, f"{scratch}/tops")
    feed(spark, archive, f"{scratch}/in2", lambda: rs.top_locations_bounded_stream(
        topic_file_stream(spark, f"{scratch}/in2", 1), tops, StreamSettings(f"{scratch}/ckpt2", NOW)), end=True)
    same(top_of_window_tops(tops.read()), expected)
    same(tops.read(), jobs.top_locations_per_window(spark, tables(SF)))


def test_vehicle_streams_equal_batch(spark, archive, scratch):
    emitted = vs.emitted_stats_table(spark, f"{scratch}/emitted")
    per_vehicle = vs.vehicle_table(spark, f"{scratch}/vehicles")
    feed(spark, archive, f"{scratch}/in", lambda: vs.vehicle_speed_stream(
        topic_file_stream(spark, f"{scratch}/in", 1), emitted, per_vehicle,
        StreamSettings(f"{scratch}/ckpt", NOW), delay="3 minutes"), end=True)
    same(emitted.read(), jobs.vehicle_speed_stats(spark, tables(SF)))
    same(per_vehicle.read().drop("start", "end"), jobs.vehicle_stats_table(spark, tables(SF)))

    texts = vs.emitted_text_table(spark, f"{scratch}/texts")
    text_set = vs.text_set_table(spark, f"{scratch}/set")
    feed(spark, archive, f"{scratch}/in2", lambda: vs.vehicle_top_locations_stream(
        topic_file_stream(spark, f"{scratch}/in2", 1), texts, text_set,
        StreamSettings(f"{scratch}/ckpt2", NOW), delay="3 minutes"), end=True)
    same(texts.read(), jobs.vehicle_top_locations_text(spark, tables(SF)))
    same(text_set.read(), jobs.vehicle_top_text_table(spark, tables(SF)))


def test_vehicle_update_stream_equals_batch(spark, archive, scratch):
    table = vs.emitted_stats_table(spark, f"{scratch}/t")
    feed(spark, archive, f"{scratch}/in", lambda: vs.vehicle_speed_update_stream(
        topic_file_stream(spark, f"{scratch}/in", 1), table, StreamSettings(f"{scratch}/ckpt", NOW)))
    same(table.read(), jobs.vehicle_speed_stats(spark, tables(SF)))


def test_watermark_ignores_and_counts_late_records(spark, scratch):
    box = Box(39.7507, 39.7545, -104.9733, -104.9685)
    inside = dict(latitude=39.752, longitude=-104.97)
    first = [record(reading(speed_kmh=10.0, **inside), s, i) for i, s in enumerate([0, 40, 100])]
    late = [record(reading(speed_kmh=99.0, **inside), 5, 3)]  # made-up record 95 s late
    folder = f"{scratch}/in"
    table = rs.region_table(spark, f"{scratch}/t")
    queries = []
    for rows in (first, late):
        frame(spark, rows).write.mode("append").parquet(folder)
        q = rs.region_speed_watermarked(topic_file_stream(spark, folder), box, table,
                                         StreamSettings(f"{scratch}/ckpt", NOW), delay="30 seconds")
        q.awaitTermination()
        queries.append(q)
    got = {r.start.second: r.count_speed for r in table.read().collect()}
    assert got[0] == 1  # the late record did not reach its window
    dropped = sum(r["rows_dropped"] for q in queries for r in rows_dropped_by_watermark(q))
    report = dropped_rows_report(spark, queries).collect()
    assert sum(r.rows_dropped for r in report) == dropped
    assert dropped >= 1


def test_csv_folder_stream_equals_scan(spark, scratch):
    import os

    lines = spark.read.parquet(f"{tables('sf0.01')}/reading_files.parquet")
    folder = f"{scratch}/incoming"
    os.makedirs(folder)
    readings = csv_folder.readings_table(spark, f"{scratch}/readings")
    refused = csv_folder.refused_table(spark, f"{scratch}/refused")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name in sorted(by_file):
        with open(f"{folder}/{name}", "w", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(by_file[name])))
        q = csv_folder.csv_folder_stream(spark, folder, readings, refused,
                                         StreamSettings(f"{scratch}/ckpt", NOW))
        q.awaitTermination()
    same(readings.read(), jobs.csv_scan(spark, tables("sf0.01")))
    assert sorted(r.file_name for r in refused.read().collect()) == sorted(
        {r.file_name for r in jobs.csv_bad_lines(spark, tables("sf0.01")).collect()})


def test_watermarked_stream_with_covering_delay_equals_batch(spark, archive, scratch):
    box = area_box(spark, tables(SF))
    table = rs.region_table(spark, f"{scratch}/t")
    feed(spark, archive, f"{scratch}/in", lambda: rs.region_speed_watermarked(
        topic_file_stream(spark, f"{scratch}/in", 1), box, table, StreamSettings(f"{scratch}/ckpt", NOW),
        delay="3 minutes"), end=True)
    same(table.read(), jobs.region_speed_stats(spark, tables(SF)))


def test_top_locations_history_keeps_every_snapshot_row(spark, archive, scratch):
    from pyspark.sql import functions as F

    table = rs.top_locations_table(spark, f"{scratch}/top")
    feed(spark, archive, f"{scratch}/in", lambda: rs.top_locations_stream(
        topic_file_stream(spark, f"{scratch}/in", 1), table, StreamSettings(f"{scratch}/ckpt", NOW)), count=4)
    history = table.history()
    batches = [r.batch for r in history.select("batch").distinct().collect()]
    assert all(history.where(F.col("batch") == b).count() <= 5 for b in batches)
    final = {(r.start, r.latitude, r.longitude): r.freq for r in jobs.location_freq(spark, tables(SF)).collect()}
    kept = table.read().collect()
    assert {(r.start, r.latitude, r.longitude) for r in rs.latest_snapshot(table).collect()} <= {
        (r.start, r.latitude, r.longitude) for r in kept}
    assert all(r.freq <= final[(r.start, r.latitude, r.longitude)] for r in kept)  # counts only grow


def test_arrival_time_windows_count_every_reading_once(spark, archive, scratch):
    from pyspark.sql import functions as F

    stats = vs.emitted_stats_table(spark, f"{scratch}/stats")
    texts = vs.emitted_text_table(spark, f"{scratch}/texts")

    def start():
        queries = vs.processing_time_streams(
            topic_file_stream(spark, f"{scratch}/in", 1), stats, texts,
            StreamSettings(f"{scratch}/ckpt/stats", NOW), StreamSettings(f"{scratch}/ckpt/texts", NOW))
        queries[1].awaitTermination()
        return queries[0]

    feed(spark, archive, f"{scratch}/in", start)
    total = stats.read().agg(F.sum("count")).first()[0]
    assert total == jobs.decode_strict(spark, tables(SF)).count()


def test_consumer_apps_equal_batch(spark, archive, scratch):
    from fleetlens.streaming.apps import AppPaths, start_region_consumer, start_vehicle_consumer

    box = area_box(spark, tables(SF))
    paths = AppPaths(scratch)

    def region_app():
        queries = start_region_consumer(topic_file_stream(spark, f"{scratch}/in", 1), box, paths, NOW)
        await_all(queries[1:])
        return queries[0]

    feed(spark, archive, f"{scratch}/in", region_app)
    same(rs.region_table(spark, paths.table("region_stats")).read(), jobs.region_speed_stats(spark, tables(SF)))
    same(rs.latest_snapshot(rs.top_locations_table(spark, paths.table("top_locations"))), jobs.top_locations(spark, tables(SF)))

    def vehicle_app():
        queries = start_vehicle_consumer(topic_file_stream(spark, f"{scratch}/in2", 1), paths, NOW)
        await_all(queries[1:])
        return queries[0]

    feed(spark, archive, f"{scratch}/in2", vehicle_app, end=True)
    same(vs.vehicle_table(spark, paths.table("vehicle_stats")).read().drop("start", "end"),
         jobs.vehicle_stats_table(spark, tables(SF)))
    same(vs.text_set_table(spark, paths.table("vehicle_top_texts")).read(), jobs.vehicle_top_text_table(spark, tables(SF)))


class _FailsOnceAfterWriting(rs.KeyedTable):
    """A table whose first write of one batch succeeds and then fails, as a crash between
    the sink write and the stream's commit would (a made-up failure for the test)."""

    fail_batch = 1
    failed = False

    def write(self, df, batch):
        super().write(df, batch)
        if batch == self.fail_batch and not _FailsOnceAfterWriting.failed:
            _FailsOnceAfterWriting.failed = True
            raise RuntimeError("made-up crash after the sink write")


def test_failed_batch_is_replayed_without_double_counting(spark, archive, scratch):
    from tests.streams import portions

    box = area_box(spark, tables(SF))
    base = rs.region_table(spark, f"{scratch}/t")
    table = _FailsOnceAfterWriting(spark, base.path, base.schema, base.key)
    folder = f"{scratch}/in"
    settings = StreamSettings(f"{scratch}/ckpt", NOW)
    failures = 0
    for part in portions(archive, 3):
        part.coalesce(1).write.mode("append").parquet(folder)
        for _attempt in range(2):
            q = rs.region_speed_stream(topic_file_stream(spark, folder), box, table, settings)
            try:
                q.awaitTermination()
                break
            except Exception:
                failures += 1
    assert failures == 1
    same(table.read(), jobs.region_speed_stats(spark, tables(SF)))
