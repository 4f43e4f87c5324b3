"""Entry-point argument checks, stream failure handling and the Kafka frame shape."""

import pytest
from pyspark.sql import functions as F

from fleetlens.sinks.kafka import kafka_frame
from fleetlens.streaming.apps import main, parse_box
from fleetlens.streaming.common import await_all


def test_parse_box_takes_exactly_four_finite_numbers():
    box = parse_box(["41.576", "41.596", "-93.64", "-93.608"])
    assert (box.min_lat, box.max_lat, box.min_lon, box.max_lon) == (41.576, 41.596, -93.64, -93.608)
    for bad in (["1", "2", "3"], ["1", "2", "3", "x"], ["1", "2", "3", "inf"], ["2", "1", "3", "4"]):
        with pytest.raises(ValueError):
            parse_box(bad)


def test_main_needs_a_source():
    with pytest.raises(SystemExit):
        main(["region", "41.5", "41.6", "-93.7", "-93.5", "--root", "/tmp/unused"])


class _FailedQuery:
    name, id, isActive = "broken", 1, False

    def awaitTermination(self):
        return None

    def exception(self):
        return "boom"


class _RunningQuery:
    name, id = "other", 2

    def __init__(self):
        self.isActive, self.stopped = True, False

    def awaitTermination(self):
        return None

    def exception(self):
        return None

    def stop(self):
        self.stopped, self.isActive = True, False


def test_await_all_stops_the_others_and_raises_when_one_fails():
    other = _RunningQuery()
    with pytest.raises(RuntimeError, match="broken"):
        await_all([_FailedQuery(), other])
    assert other.stopped


def test_kafka_frame_is_unkeyed_bytes(spark):
    frame = kafka_frame(spark.createDataFrame([("{}",)], "value string"))
    assert [(f.name, f.dataType.simpleString()) for f in frame.schema.fields] == [("key", "binary"), ("value", "binary")]
    row = frame.collect()[0]
    assert row.key is None and bytes(row.value) == b"{}"
    assert frame.select(F.col("value").cast("string")).first()[0] == "{}"


def test_publish_needs_broker_and_folder():
    with pytest.raises(SystemExit):
        main(["publish", "--root", "/tmp/unused"])


def test_batch_runner_lists_and_runs_jobs(spark, scratch, capsys):
    from fleetlens.plans.run import available_jobs
    from fleetlens.plans.run import main as run_main
    from tests.conftest import tables

    assert {"region_speed_stats", "vehicle_speed_stats", "csv_scan", "top_locations"} <= set(available_jobs())
    assert run_main(["--list"]) == 0 and "region_speed_stats" in capsys.readouterr().out
    out = f"{scratch}/region"
    run_main(["region_speed_stats", tables("sf0.001"), out, "--box", "41.576", "41.596", "-93.64", "-93.608"])
    assert spark.read.parquet(out).count() == 44
