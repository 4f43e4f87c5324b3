"""Runs, numbering and running values across blocks, and percentiles from counts; all rows are made up."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.movement import area_visits, vehicle_trips
from fleetlens.operators.region import audited_windows
from fleetlens.operators.series import fold_of_earlier, numbered, runs
from fleetlens.operators.traffic import busy_zones, counted_percentile
from tests.messages import EPOCH


def points(seed):
    chance = random.Random(seed)
    return sorted({(chance.choice("ab"), chance.randrange(-60, 200)) for _ in range(90)})


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_runs_do_not_depend_on_the_blocks(spark, width):
    rows = points(1)
    found = runs(spark.createDataFrame(rows, "k string, at long").withColumn("n", F.lit(1)), ["k"], "at", 5, width, {"n": F.sum})
    expected = []
    for key, at in rows:
        if expected and expected[-1][0] == key and at - expected[-1][2] <= 5:
            expected[-1][2:] = [at, expected[-1][3] + 1]
        else:
            expected.append([key, at, at, 1])
    assert sorted(map(list, found.collect())) == expected


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_values_of_earlier_rows_are_carried_over_blocks(spark, width):
    rows = [(k, at, (at * 37) % 101) for k, at in points(2)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    found = fold_of_earlier(numbered(df, ["k"], "at", width), ["k"], "at", F.col("v"), F.max, F.greatest, width, "most").collect()
    for r in found:
        earlier = [v for k, at, v in rows if k == r["k"] and at < r["at"]]
        assert (r["number"], r["most"]) == (len(earlier), max(earlier, default=None))
    assert len(found) == len(rows)


def test_percentiles_from_counts(spark):
    chance = random.Random(4)
    values = {g: [chance.choice([0.0, 1.5, 2.0, 7.25]) for _ in range(n)] for g, n in enumerate([1, 2, 3, 20, 100])}
    rows = [(g, v) for g, own in values.items() for v in own]
    counted = spark.createDataFrame(rows, "g int, v double").groupBy("g", "v").agg(F.count("*").alias("n"))
    for percent in (50, 85, 100):
        found = {r["g"]: r["p"] for r in counted_percentile(counted, ["g"], "v", percent, "p").collect()}
        assert found == {g: sorted(own)[math.ceil(len(own) * percent / 100) - 1] for g, own in values.items()}


def timed(rows):
    return [(unit, None if s is None else f"2024-01-01 {s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}", km, lat) for unit, s, km, lat in rows]


COLUMNS = "id string, timestamp string, odometer double, latitude double"


def test_a_silence_of_exactly_the_gap_does_not_split_a_trip(spark):
    rows = [("a", 3500, 1.0, 0), ("a", 3800, None, 0), ("a", 3800, 4.0, 0), ("a", 4101, None, 0), ("A", 3500, None, 0), (None, 1, 1.0, 0), ("a", None, 9.0, 0)]
    found = vehicle_trips(spark.createDataFrame([(*r[:3], float(r[3])) for r in timed(rows)], COLUMNS))
    got = sorted((r["id"], r["start"].minute, r["end"].minute, r["readings"], r["distance_km"]) for r in found.collect())
    assert got == [("A", 58, 58, 1, None), ("a", 8, 8, 1, None), ("a", 58, 3, 3, 3.0)]


def test_silence_does_not_end_a_visit_but_a_time_outside_does(spark):
    rows = [("a", 0, 0, 5.0), ("a", 20000, 0, 5.0), ("a", 20001, 0, 50.0), ("a", 20002, 0, 5.0), ("a", 20002, 0, 50.0), ("b", 1, 0, 50.0)]
    readings = spark.createDataFrame([(u, t, float(k), lat) for u, t, k, lat in timed(rows)], COLUMNS).withColumn("longitude", F.lit(5.0))
    areas = spark.createDataFrame([(1, 0.0, 10.0, 0.0, 10.0), (2, 4.0, 60.0, 4.0, 6.0), (3, None, 9.0, 0.0, 9.0)], "area_id long, min_lat double, max_lat double, min_lon double, max_lon double")
    found = area_visits(readings, areas)
    assert sorted((r["area_id"], r["id"], r["times"]) for r in found.collect()) == [(1, "a", 1), (1, "a", 2), (2, "a", 4), (2, "b", 1)]


def test_zones_join_cells_that_touch_at_a_corner(spark):
    cells = {(1.001, -0.001): 8, (1.002, 0.0): 9, (1.003, 0.001): 9, (1.005, 0.001): 20, (3.0, 3.0): 1, (4.0, 4.0): 1, (5.0, 5.0): 1}
    rows = [(lat, lon, 5.0) for (lat, lon), n in cells.items() for _ in range(n)] + [(0.0, 0.0, 5.0)] * 50 + [(1.0, None, 5.0), (1.0, 1.0, 121.0)]
    found = busy_zones(spark.createDataFrame(rows, "latitude double, longitude double, speed_kmh double"), factor=1.0)
    assert sorted(tuple(r) for r in found.collect()) == [(1.002, 0.0, 3, 26, 1.001, 1.003, -0.001, 0.001), (1.005, 0.001, 1, 20, 1.005, 1.005, 0.001, 0.001)]
    assert busy_zones(spark.createDataFrame([], "latitude double, longitude double, speed_kmh double")).count() == 0


def test_a_stored_window_without_numbers_equals_nothing(spark):
    columns = "start timestamp, end timestamp, mean_speed double, min_speed double, max_speed double, count_speed long"

    def window(second, *figures):
        return (EPOCH + timedelta(seconds=second), EPOCH + timedelta(seconds=second + 10), *figures)

    true = [window(s, 2.0, 1.0, 3.0, 2) for s in (0, 10, 20, 30)]
    stored = [window(0, 2.0000005, 1.0, 3.0, 2), window(10, math.nan, 1.0, 3.0, 2), window(20, 2.0, None, 3.0, 2), window(-10, 1.0, 1.0, 1.0, 1), window(40, 1.0, 1.0, 1.0, 1), window(50, 1.0, 1.0, 1.0, 1)]
    times = spark.createDataFrame([(EPOCH,), (EPOCH + timedelta(seconds=40),)], "at timestamp")
    found = audited_windows(spark.createDataFrame(stored, columns), spark.createDataFrame(true, columns), times).orderBy("start").collect()
    assert [r["status"] for r in found] == ["uncovered", "equal", "different", "different", "missing", "extra", "uncovered"]
    empty = audited_windows(spark.createDataFrame(stored, columns), spark.createDataFrame([], columns), times.limit(0))
    assert {r["status"] for r in empty.collect()} == {"uncovered"}
