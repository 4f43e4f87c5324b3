"""CSV export rules on made-up lines: quoting, carriage returns, number forms, bad lines."""

import json

import pytest

from fleetlens.functions.decode import decode_lenient, decode_strict
from fleetlens.functions.encode import json_encode
from fleetlens.plans.publish import publishable_messages
from fleetlens.sources import csv_exports

GOOD = "2024-01-01 00:00:00,a,car,41.5,-93.6,12.5,0.1,2.0,10.0,3.0"
FILES = {
    "clean.csv": [
        "﻿timestamp,id,type,lat,lon,speed,acc,dist,odo,pos",
        GOOD,
        '2024-01-01 00:00:01,b,"bus, articulated",41.5,-93.6, 12.5 ,1e-1,.5,10.,+3',
        "2024-01-01 00:00:02,c,car,41.5,-93.6,NaN,-INF,infinity,10.0,3.0,",
        "2024-01-01 00:00:03,d,car,41.5,-93.6,12,5,0.1,2.0,10.0,3.0",
        GOOD + "\r",
        GOOD,
        '2024-01-01 00:00:04,"say ""hi""",car,41.5,-93.6,1,2,3,4,5',
    ],
    "broken.csv": [
        "time,unit,kind,lat,lng,speed,acc,distance_m,odometer_km,position",
        GOOD,
        "2024-01-01 00:00:05,e,car,41.5,-93.6,n/a,0.1,2.0,10.0,3.0",
        "",
        "2024-01-01 00:00:06,f,car,41.5,-93.6",
        "2024-01-01 00:00:07,g,car,41.5,-93.6,,0.1,2.0,10.0,3.0",
        GOOD,
    ],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, i + 1, line) for f, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_scan_refuses_files_with_bad_lines(lines):
    got = {(r.file_name, r.line_no): r for r in csv_exports.csv_scan(lines).collect()}
    assert {f for f, _ in got} == {"clean.csv"}
    assert len(got) == len(FILES["clean.csv"]) - 1
    assert got[("clean.csv", 3)].type == "bus, articulated"
    assert got[("clean.csv", 3)].speed_kmh == 12.5 and got[("clean.csv", 3)].acceleration == 0.1
    assert got[("clean.csv", 3)].distance == 0.5 and got[("clean.csv", 3)].pos == 3.0
    special = got[("clean.csv", 4)]
    assert special.speed_kmh != special.speed_kmh and special.acceleration == float("-inf")
    split = got[("clean.csv", 5)]  # a decimal comma shifts the fields; the eleventh is ignored
    assert (split.speed_kmh, split.acceleration, split.pos) == (12.0, 5.0, 10.0)
    assert got[("clean.csv", 6)].pos == 3.0
    assert got[("clean.csv", 8)].id == 'say "hi"'


def test_bad_lines_are_quarantined_exactly(lines):
    bad = sorted((r.file_name, r.line_no, r.line) for r in csv_exports.csv_bad_lines(lines).collect())
    assert bad == [("broken.csv", n, FILES["broken.csv"][n - 1]) for n in (3, 4, 5, 6)]


def test_permissive_flags_every_line(lines):
    rows = {(r.file_name, r.line_no): r for r in csv_exports.csv_scan_permissive(lines).collect()}
    assert len(rows) == sum(len(v) - 1 for v in FILES.values())
    assert rows[("broken.csv", 3)].bad and rows[("broken.csv", 3)].speed_kmh is None
    assert rows[("broken.csv", 3)].acceleration == 0.1
    assert rows[("broken.csv", 4)].bad and rows[("broken.csv", 4)].timestamp is None
    assert rows[("broken.csv", 5)].bad and rows[("broken.csv", 5)].longitude == -93.6
    assert rows[("broken.csv", 5)].speed_kmh is None
    assert not rows[("broken.csv", 2)].bad


def test_publish_stops_a_file_at_its_first_bad_line(spark, lines):
    from pyspark.sql import functions as F

    messages, failed = publishable_messages(lines, F.to_timestamp(F.lit("2024-01-01 00:00:00")))
    sent = sorted((r.file_name, r.line_no) for r in messages.collect())
    assert ("broken.csv", 2) in sent and not [s for s in sent if s[0] == "broken.csv" and s[1] >= 3]
    assert [(r.file_name, r.first_bad_line) for r in failed.collect()] == [("broken.csv", 3)]
    one = json.loads([r.value for r in messages.collect() if r.line_no == 2][0])
    assert set(one) == {"timestamp", "id", "type", "latitude", "longitude", "speed_kmh",
                        "acceleration", "distance", "odometer", "pos", "ts"}
    assert one["ts"] == 1704067200 and one["speed_kmh"] == 12.5


def test_encode_then_decode_gives_the_reading_back(spark, lines):
    from pyspark.sql import functions as F

    readings = csv_exports.csv_scan(lines).where(~F.col("file_name").contains("broken"))
    finite = readings.where("line_no != 4")
    encoded = json_encode(finite, F.to_timestamp(F.lit("2024-01-01 00:00:00")), keep=("file_name", "line_no"))
    back = encoded.withColumn("partition", F.lit(0)).withColumn("offset", F.col("line_no"))
    fields = ["timestamp", "id", "type", "latitude", "longitude", "speed_kmh", "acceleration", "distance", "odometer", "pos"]
    expected = sorted(tuple(r[f] for f in fields) for r in finite.collect())
    for decoder in (decode_lenient, decode_strict):
        got = sorted(tuple(r[f] for f in fields) for r in decoder(back).collect())
        assert got == expected


def test_text_files_are_numbered_across_splits(spark, scratch):
    # One file split into many byte ranges must still number its lines 1..n in order.
    import os

    folder = scratch + "/exports"
    os.makedirs(folder)
    lines_out = ["header"] + [f"line {i}" for i in range(1, 5000)]
    with open(f"{folder}/big.csv", "w") as fh:
        fh.write("\n".join(lines_out))
    with open(f"{folder}/small.csv", "w") as fh:
        fh.write("h\r\nx\r\n")
    reader = spark.read.option("lineSep", "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        numbered = csv_exports.lines_of_text_files(reader.text(folder))
        got = {(r.file_name, r.line_no): r.line for r in numbered.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got[("big.csv", 1)] == "header"
    assert all(got[("big.csv", i + 1)] == lines_out[i] for i in range(len(lines_out)))
    assert got[("small.csv", 2)] == "x\r"


def test_publish_stream_sends_each_file_once(spark, scratch):
    import os

    from pyspark.sql import types as T

    from fleetlens.sinks.keyed_table import KeyedTable
    from fleetlens.streaming.common import StreamSettings
    from fleetlens.streaming.publish import publish_stream

    folder = f"{scratch}/exports"
    os.makedirs(folder)
    schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("value", T.StringType())])
    sent = KeyedTable(spark, f"{scratch}/sent", schema, ("file_name", "line_no"))
    failures = []

    def send(messages, failed, batch_id):
        sent.write(messages, batch_id)
        failures.extend(r.file_name for r in failed.collect())

    for name in ("clean.csv", "broken.csv"):
        with open(f"{folder}/{name}", "w") as fh:
            fh.write("\n".join(FILES[name]))
        q = publish_stream(spark, folder, send, StreamSettings(f"{scratch}/ckpt", {"availableNow": True}))
        q.awaitTermination()
    got = sorted((r.file_name, r.line_no) for r in sent.read().collect())
    assert got == sorted([("clean.csv", n) for n in range(2, len(FILES["clean.csv"]) + 1)] + [("broken.csv", 2)])
    assert failures == ["broken.csv"]
    assert all(set(json.loads(r.value)) >= {"ts", "speed_kmh"} for r in sent.read().collect())


def test_line_starting_with_an_empty_field_keeps_all_fields(spark):
    rows = [("f.csv", 1, "h"), ("f.csv", 2, ",U1,car,41.5,-93.6,12.5,0.1,2.0,10.0,3.0"),
            ("f.csv", 3, ",,,41.5,-93.6,12.5,0.1,2.0,10.0,3.0")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r for r in csv_exports.csv_scan(lines).collect()}
    assert (got[2].timestamp, got[2].id, got[2].type, got[2].pos) == ("", "U1", "car", 3.0)
    assert (got[3].timestamp, got[3].id, got[3].type) == ("", "", "")
