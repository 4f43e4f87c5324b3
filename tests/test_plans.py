"""Physical plans: no Python in the hot path, pruned scans, bounded rankings, no pair joins."""

import re

import pytest

from fleetlens.plans import jobs
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JOB_NAMES = [
    "speed_cap", "bbox_filter", "region_speed_stats", "vehicle_speed_stats", "location_freq", "vehicle_cell_freq",
    "top_locations", "top_locations_per_window", "vehicle_top_locations", "vehicle_top_locations_text",
    "vehicle_top_text_table", "vehicle_stats_table", "area_membership", "area_speed_stats",
    "region_speed_by_reading_time", "snap_half_up", "snap_half_ceiling", "cell_key", "csv_scan", "csv_bad_lines",
    "csv_scan_permissive", "topic_source", "topic_text_source", "decode_lenient", "decode_strict",
    "strict_rejects", "json_encode", "readings_publish",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_and_no_pair_joins(spark, name):
    text = plan(getattr(jobs, name)(spark, tables("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_topic_scan_reads_only_needed_columns(spark):
    text = plan(jobs.region_speed_stats(spark, tables("sf0.001")))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "value" in schema and "timestampType" not in schema and "key:" not in schema and "topic" not in schema


def test_rankings_are_bounded_before_the_exchange(spark):
    assert "WindowGroupLimit" in plan(jobs.vehicle_top_locations(spark, tables("sf0.001")))
    assert "TakeOrderedAndProject" in plan(jobs.top_locations(spark, tables("sf0.001")))


def test_record_copies_collapse_with_a_hash_aggregate(spark):
    text = plan(jobs.decode_strict(spark, tables("sf0.001")))
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_each_message_is_parsed_once(spark):
    for job in (jobs.region_speed_stats, jobs.vehicle_speed_stats):
        text = plan(job(spark, tables("sf0.001")))
        assert text.count("from_json") == text.count("explode(array(from_json") > 0
        assert len(re.findall(r"\n\(\d+\) Generate|Generate explode", text)) == 1 and "json_tuple" not in text
