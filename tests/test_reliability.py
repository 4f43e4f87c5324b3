"""Late records, failing streams, unfinished compactions and awkward values; all rows are made up for the tests."""

import math
import time
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geo import Box
from fleetlens.functions.stats import exact_mean
from fleetlens.operators import region
from fleetlens.schema import REGION_STATS
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sources import csv_exports
from fleetlens.sources.topic import topic_file_stream
from fleetlens.streaming import region as rs
from fleetlens.streaming.common import StreamSettings, await_all
from tests.messages import frame, reading, record

BOX = Box(39.0, 40.0, -105.0, -104.0)


def test_records_hours_late_still_update_their_window(spark, scratch):
    """A far-future record comes first, then older ones, then a copy of one of them."""
    table = rs.region_table(spark, f"{scratch}/table")
    for offset, second in enumerate([10**8, 7200, 5, 0, 7200]):
        row = record(reading(), second, min(offset, 3) if offset < 4 else 1)
        frame(spark, [row]).write.mode("append").parquet(f"{scratch}/in")
        settings = StreamSettings(f"{scratch}/ckpt", {"availableNow": True})
        rs.region_speed_stream(topic_file_stream(spark, f"{scratch}/in"), BOX, table, settings).awaitTermination()
    assert sorted(r["count_speed"] for r in table.read().collect()) == [1, 1, 2]


def test_a_failing_stream_stops_the_others(spark, scratch):
    def fail(batch, number):
        raise ValueError("made to fail")

    rate = spark.readStream.format("rate").load()
    first = rate.writeStream.foreachBatch(lambda batch, number: None).option("checkpointLocation", f"{scratch}/a").start()
    second = rate.writeStream.foreachBatch(fail).option("checkpointLocation", f"{scratch}/b").start()
    began = time.time()
    with pytest.raises(RuntimeError, match="failed"):
        await_all([first, second])
    assert not first.isActive and time.time() - began < 60


def test_unfinished_compactions_count_for_nothing(spark, scratch):
    schema = "start timestamp, end timestamp, mean_speed double, min_speed double, max_speed double, count_speed long"
    rows = spark.range(8).select(
        F.timestamp_seconds("id").alias("start"), F.timestamp_seconds(F.col("id") + 10).alias("end"),
        *[F.lit(1.0).alias(c) for c in ("mean_speed", "min_speed", "max_speed")], F.col("id").alias("count_speed"),
    )
    rows.where("count_speed < 6").write.parquet(f"{scratch}/prior")
    table = KeyedTable(spark, f"{scratch}/table", REGION_STATS, ("start", "end"), base=f"{scratch}/prior")
    assert table.read().count() == 6
    table.write(rows.where("count_speed >= 4"), 0)
    # What a crash leaves: a folder without the mark of a finished write.
    spark.createDataFrame([], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/table/compacted/upto=0-crashed"
    )
    assert table.compactions() == [] and table.read().count() == 8
    assert table.compact() == 0 and table.compact() == 0
    assert table.compactions() == [0] and table.read().count() == 8


@pytest.mark.parametrize("values", [[1e-7, 3e-7], [0.1, 0.2, 0.3], [1 / 3, 2 / 3, 1e-9], [1e300, 1.0]])
def test_means_are_the_true_ones(spark, values):
    true = float(sum(map(Fraction, values)) / len(values))
    for order in (values, values[::-1]):
        found = spark.createDataFrame([(v,) for v in order], "x double").agg(exact_mean(F.col("x"))).first()[0]
        assert math.isclose(found, true, rel_tol=1e-15)


def test_long_and_odd_csv_fields(spark):
    lines = ['"' + "a," * 500_000 + '"', '"' + '""' * 100_000 + '",b', '"a"b,"c""d"e', '"open,x', '""', "a,,"]
    found = spark.createDataFrame(list(enumerate(lines)), "n long, line string").orderBy("n").select(csv_exports.split_fields(F.col("line"))).collect()
    assert [r[0] for r in found] == [["a," * 500_000], ['"' * 100_000, "b"], ["ab", 'c"de'], ['"open', "x"], [""], ["a", "", ""]]


def test_files_of_one_name_in_two_folders_stay_apart(spark, tmp_path):
    for folder in ("north +1", "south"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "log.csv").write_bytes(b"head\r\none\rstill one\ntwo\n")
    found = csv_exports.read_export_folder(spark, str(tmp_path)).collect()
    lines = ["head\r", "one\rstill one", "two"]
    assert sorted(map(tuple, found)) == [(f"{f}/log.csv", i, line) for f in ("north +1", "south") for i, line in enumerate(lines, 1)]


def test_areas_of_any_size_take_few_cells(spark):
    inf = math.inf
    areas = [(1, -90.0, 90.0, -180.0, 180.0), (2, 10.0, inf, -inf, 20.0), (3, 10.0, 10.001, 5.0, 5.001), (4, 5.0, 5.0, 0.0, 1.0), (5, None, 1.0, 0.0, 1.0)]
    table = spark.createDataFrame(areas, "area_id long, min_lat double, max_lat double, min_lon double, max_lon double")
    assert max(r["count"] for r in region.area_cells(table).groupBy("area_id").count().collect()) <= 100
    points = [(10.0005, 5.0005), (89.0, 19.9), (5000.0, -7000.0), (-90.0, 0.0), (10.0, 5.0)]
    found = region.area_membership(spark.createDataFrame(points, "latitude double, longitude double"), table).collect()
    expected = [(*p, a) for p in points for a, *b in areas if None not in b and b[0] < p[0] < b[1] and b[2] < p[1] < b[3]]
    assert sorted((r["latitude"], r["longitude"], r["area_id"]) for r in found) == sorted(expected)
