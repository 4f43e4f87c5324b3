"""Hand-computed cases: window edges, box edges, the speed cap, rounding ties, rank ties,
all-negative speeds and a late record (times are seconds after 2024-01-01 UTC)."""

import datetime as dt

import pytest

from fleetlens.functions.decode import decode_lenient, decode_strict
from fleetlens.functions.geo import Box
from fleetlens.operators import locations, region, vehicle
from fleetlens.sources.topic import one_per_record, topic_records
from tests.messages import EPOCH, frame, reading, record

BOX = Box(39.7507, 39.7545, -104.9733, -104.9685)

# second, id, latitude, longitude, speed_kmh -- the last row arrives late.
CASES = [
    (0, "a", 39.7520, -104.9700, 9.5),
    (4, "a", 39.7521, -104.9701, 100.0),
    (9.999, "b", 39.7524, -104.9704, 34.5),
    (10, "a", 39.7520, -104.9700, 120.0),
    (11, "a", 39.7520, -104.9700, 120.5),
    (12, "b", 39.7545, -104.9700, 50.0),
    (13, "b", 39.7600, -104.1250, 60.0),
    (21, "b", 39.7700, -104.9800, -1.0),
    (22, "b", 39.7800, -104.9900, -3.0),
    (30, "a", 39.7520, -104.9700, 0.0),
    (5, "a", 39.7520, -104.9700, 10.5),
]


def at(second):
    return EPOCH + dt.timedelta(seconds=second)


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        record(reading(id=i, latitude=lat, longitude=lon, speed_kmh=s), sec, offset)
        for offset, (sec, i, lat, lon, s) in enumerate(CASES)
    ]
    # A copy of one record (same partition and offset) must count once.
    rows.append(rows[0])
    return topic_records(frame(spark, rows))


def lenient(messages):
    return one_per_record(decode_lenient(messages))


def strict(messages):
    return one_per_record(decode_strict(messages))


def test_region_speed_stats(messages):
    got = region.region_speed_stats(lenient(messages), BOX).orderBy("start").collect()
    assert [(r.start, r.mean_speed, r.min_speed, r.max_speed, r.count_speed) for r in got] == [
        (at(0), 38.625, 9.5, 100.0, 4),
        (at(10), 120.0, 120.0, 120.0, 1),
        (at(30), 0.0, 0.0, 0.0, 1),
    ]
    assert all(r.end == r.start + dt.timedelta(seconds=10) for r in got)


def test_top_locations(messages):
    got = locations.top_locations(locations.location_freq(lenient(messages))).collect()
    assert [(r.start, r.latitude, r.longitude, r.freq) for r in got] == [
        (at(0), 39.752, -104.97, 4),
        (at(10), 39.752, -104.97, 1),
        (at(10), 39.755, -104.97, 1),
        (at(10), 39.76, -104.125, 1),
        (at(20), 39.77, -104.98, 1),
    ]


def test_vehicle_speed_stats(messages):
    got = vehicle.vehicle_speed_stats(strict(messages)).orderBy("start", "id").collect()
    assert [(r.start, r.id, r.min_speed, r.max_speed, r.mean_speed, r["count"]) for r in got] == [
        (at(0), "a", 9.5, 100.0, 40.0, 3),
        (at(0), "b", 34.5, 34.5, 34.5, 1),
        (at(10), "a", 120.0, 120.5, 120.25, 2),
        (at(10), "b", 50.0, 60.0, 55.0, 2),
        (at(20), "b", -3.0, -1.0, -2.0, 2),
        (at(30), "a", 0.0, 0.0, 0.0, 1),
    ]


def test_vehicle_top_locations_text(messages):
    got = vehicle.vehicle_top_locations_text(strict(messages)).orderBy("start", "id").collect()
    assert [(r.start, r.id, r.latitude_longitude_count) for r in got] == [
        (at(0), "a", "[(39.75 -104.97,5)]"),
        (at(0), "b", "[(39.75 -104.97,2), (39.76 -104.12,1), (39.77 -104.98,1)]"),
        (at(30), "a", "[(39.75 -104.97,1)]"),
    ]


def test_vehicle_top_locations_ranks(messages):
    ranked = vehicle.rank_vehicle_cells(vehicle.vehicle_cell_freq(strict(messages)))
    b = ranked.where("id = 'b'").orderBy("rank").collect()
    assert [(r.rank, r.latitude, r.longitude, r.freq) for r in b] == [
        (1, 39.75, -104.97, 2), (2, 39.76, -104.12, 1), (3, 39.77, -104.98, 1),
    ]


def test_top_locations_per_window_agrees_with_overall(messages):
    freq = locations.location_freq(lenient(messages))
    per_window = locations.top_locations_per_window(freq)
    overall = locations.top_of_window_tops(per_window).collect()
    assert overall == locations.top_locations(freq).collect()


def test_box_refuses_bad_bounds():
    for bounds in [(1.0, 0.0, 0.0, 1.0), (0.0, 1.0, 0.0, float("nan")), (0.0, 1.0, None, 1.0), (0, 0, 0, 1)]:
        with pytest.raises(ValueError):
            Box(*bounds)


def test_region_by_reading_time_uses_device_clock(spark):
    # Device clocks: one an hour ahead, one malformed, one fine.
    rows = [
        record(reading(timestamp="2024-01-01 01:00:03", speed_kmh=10.0), 0, 0),
        record(reading(timestamp="2024-01-01 0:00:03", speed_kmh=20.0), 1, 1),
        record(reading(timestamp="2024-01-01 00:00:15", speed_kmh=30.0), 2, 2),
    ]
    got = region.region_speed_by_reading_time(decode_lenient(topic_records(frame(spark, rows))), BOX)
    assert sorted((r.start, r.count_speed, r.mean_speed) for r in got.collect()) == [
        (at(10), 1, 30.0), (at(3600), 1, 10.0),
    ]


def test_streams_end_on_the_hand_computed_rows(spark, scratch):
    """The same records as a stream: all but the late row first, then the late row."""
    from fleetlens.sources.topic import topic_file_stream
    from fleetlens.streaming import region as rs
    from fleetlens.streaming import vehicle as vs
    from fleetlens.streaming.common import StreamSettings, end_marker

    rows = [
        record(reading(id=i, latitude=lat, longitude=lon, speed_kmh=s), sec, offset)
        for offset, (sec, i, lat, lon, s) in enumerate(CASES)
    ]
    now = {"availableNow": True}
    folder = f"{scratch}/in"
    region_table = rs.region_table(spark, f"{scratch}/region")
    emitted = vs.emitted_stats_table(spark, f"{scratch}/emitted")
    per_vehicle = vs.vehicle_table(spark, f"{scratch}/vehicles")
    texts = vs.emitted_text_table(spark, f"{scratch}/texts")
    text_set = vs.text_set_table(spark, f"{scratch}/set")
    arrivals = [frame(spark, rows[:-1]), frame(spark, rows[-1:]), end_marker(spark, 0), end_marker(spark, 1)]
    for part in arrivals:
        part.write.mode("append").parquet(folder)
        queries = [
            rs.region_speed_stream(topic_file_stream(spark, folder), BOX, region_table,
                                   StreamSettings(f"{scratch}/c1", now)),
            vs.vehicle_speed_stream(topic_file_stream(spark, folder), emitted, per_vehicle,
                                    StreamSettings(f"{scratch}/c2", now), delay="30 seconds"),
            vs.vehicle_top_locations_stream(topic_file_stream(spark, folder), texts, text_set,
                                            StreamSettings(f"{scratch}/c3", now), delay="30 seconds"),
        ]
        for q in queries:
            q.awaitTermination()
    assert sorted(region_table.read().collect()) == sorted(region.region_speed_stats(lenient(frame_records(spark)), BOX).collect())
    assert sorted(emitted.read().collect()) == sorted(vehicle.vehicle_speed_stats(strict(frame_records(spark))).collect())
    assert sorted(texts.read().collect()) == sorted(vehicle.vehicle_top_locations_text(strict(frame_records(spark))).collect())


def frame_records(spark):
    rows = [
        record(reading(id=i, latitude=lat, longitude=lon, speed_kmh=s), sec, offset)
        for offset, (sec, i, lat, lon, s) in enumerate(CASES)
    ]
    return topic_records(frame(spark, rows))


def test_keyed_table_compaction_keeps_the_table(spark, scratch):
    from fleetlens.streaming import region as rs

    table = rs.region_table(spark, f"{scratch}/t")
    first = region.region_speed_stats(lenient(frame_records(spark)), BOX)
    table.write(first, 0)
    table.write(first.where("count_speed > 1").withColumn("count_speed", first["count_speed"] * 0 + 99), 1)
    before = sorted(table.read().collect())
    assert [r.count_speed for r in before if r.start == at(0)] == [99]
    assert table.compact() == 1 and table.compactions() == [1]
    assert sorted(table.read().collect()) == before
    table.write(first.where("count_speed = 1").withColumn("count_speed", first["count_speed"] * 0 + 7), 2)
    after = {r.start: r.count_speed for r in table.read().collect()}
    assert after[at(0)] == 99 and after[at(10)] == 7 and after[at(30)] == 7
    assert table.compact(1) == 1 and sorted(table.read().collect()) == sorted(
        table._resolve(table.history()).collect())
