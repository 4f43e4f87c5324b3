"""Streams over topics that repeat records: each counts once, and little is remembered; all rows are made up."""

import random

import pytest

from fleetlens.functions.geo import Box
from fleetlens.sources.topic import topic_file_stream
from fleetlens.streaming.common import StreamSettings
from fleetlens.streaming.merged import SeenOffsets, area_speeds, area_table, busiest_pairs, merged_stream
from fleetlens.streaming import region as rs
from tests.messages import frame, reading, record

KEYS = "partition int, offset long"


def test_ranges_of_offsets_tell_new_records_from_repeated_ones(spark, scratch):
    chance, seen, had = random.Random(6), SeenOffsets(spark, f"{scratch}/seen"), set()
    for batch in range(5):
        own = {(chance.randrange(2), chance.randrange(batch * 20, batch * 30 + 40)) for _ in range(40)}
        df = spark.createDataFrame(sorted(own), KEYS)
        assert {tuple(r) for r in seen.new(df, batch).collect()} == own - had
        seen.add(df, batch)
        seen.add(df, batch)  # a batch that is run again
        had |= own
        ranges = [tuple(r) for r in seen.before(batch + 1).collect()]
        assert {(p, o) for p, first, last in ranges for o in range(first, last + 1)} == had
        assert len(ranges) == sum((p, o - 1) not in had for p, o in had)


def test_a_gapless_archive_leaves_one_range(spark, scratch):
    seen = SeenOffsets(spark, f"{scratch}/seen")
    for batch, (low, high) in enumerate([(0, 70000), (70000, 140000), (65000, 150000)]):
        seen.add(spark.range(low, high).selectExpr("0 as partition", "id as offset"), batch)
    assert [tuple(r) for r in seen.before(3).collect()] == [(0, 0, 149999)]


class Crash(Exception):
    pass


def test_one_read_feeds_both_tables_and_a_replayed_batch_changes_nothing(spark, scratch):
    areas = spark.createDataFrame([(1, 39.0, 40.0, -105.0, -104.0), (2, 39.7, 60.0, -105.0, 0.0)], "area_id long, min_lat double, max_lat double, min_lon double, max_lon double")
    table, top = area_table(spark, f"{scratch}/areas"), rs.top_locations_table(spark, f"{scratch}/top")
    settings = StreamSettings(f"{scratch}/ckpt", {"availableNow": True})
    crashed = []

    def crash_once(readings, batch):
        if batch == 1 and not crashed:
            crashed.append(batch)
            raise Crash("made to fail after both tables were written")

    analyses = [area_speeds(spark, areas, table, settings), busiest_pairs(spark, top, settings), crash_once]
    batches = [[(5, 0), (6, 1)], [(5, 0), (100, 2), (4, 3)], [(100, 2), (7, 4)]]  # (second, offset), some of them again
    for batch in batches:
        frame(spark, [record(reading(speed_kmh=float(offset)), second, offset) for second, offset in batch]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        query = merged_stream(topic_file_stream(spark, f"{scratch}/in"), analyses, settings)
        try:
            query.awaitTermination()
        except Exception:
            merged_stream(topic_file_stream(spark, f"{scratch}/in"), analyses, settings).awaitTermination()
    assert crashed
    found = sorted((r["area_id"], r["start"].minute, r["count_speed"], r["mean_speed"], r["max_speed"]) for r in table.read().collect())
    assert found == [(area, *rest) for area in (1, 2) for rest in [(0, 4, 2.0, 4.0), (1, 1, 2.0, 2.0)]]
    assert sorted(r["freq"] for r in rs.latest_snapshot(top).collect()) == [1, 4]


@pytest.mark.parametrize("replayed", [True, False])
def test_live_and_replayed_topics_give_the_same_table(spark, scratch, replayed):
    rows = [record(reading(speed_kmh=s), t, i) for i, (t, s) in enumerate([(1, 0.1), (2, 0.2), (3, 0.3), (11, None), (12, 130.0), (21, 1e-9)])]
    frame(spark, rows).write.parquet(f"{scratch}/in")
    table = rs.region_table(spark, f"{scratch}/table")
    rs.region_speed_stream(topic_file_stream(spark, f"{scratch}/in"), Box(39.0, 40.0, -105.0, -104.0), table, StreamSettings(f"{scratch}/c", {"availableNow": True}), replayed).awaitTermination()
    found = sorted((r["count_speed"], r["mean_speed"], r["min_speed"]) for r in table.read().collect())
    assert found == [(1, 1e-9, 1e-9), (3, 0.6 / 3, 0.1)]
