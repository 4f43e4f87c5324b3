"""Properties over generated readings (all values made up by the generator)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.decode import decode_lenient, decode_strict
from fleetlens.functions.encode import json_encode
from fleetlens.functions.geo import Box
from fleetlens.operators import locations, region, vehicle
from fleetlens.schema import READING

BOX = Box(41.55, 41.65, -93.70, -93.55)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
coordinate = st.floats(min_value=-180, max_value=180, allow_nan=False)
number = st.floats(allow_nan=False, allow_infinity=False, width=64)
reading = st.tuples(text, text, text, coordinate, coordinate, number, number, number, number, number)
speedy = st.tuples(
    st.integers(0, 300),  # second of the record time
    st.sampled_from(["a", "b", "c", "00000000"]),
    st.floats(41.55, 41.65),
    st.floats(-93.70, -93.55),
    st.one_of(st.none(), st.floats(-10, 200), st.sampled_from([120.0, 120.5, -0.0, 0.0])),
)


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=20))
def test_encode_then_decode_round_trips(spark, rows):
    readings = spark.createDataFrame(rows, READING).withColumn("line_no", F.monotonically_increasing_id())
    encoded = json_encode(readings, F.to_timestamp(F.lit("2024-01-01 00:00:00")), keep=("line_no",))
    back = encoded.withColumn("partition", F.lit(0)).withColumnRenamed("line_no", "offset")
    expected = sorted(rows)
    for decoder in (decode_lenient, decode_strict):
        got = sorted(tuple(r[c] for c in READING.fieldNames()) for r in decoder(back).collect())
        assert got == expected


def _readings(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [(i, base + dt.timedelta(seconds=s), i_d, lat, lon, v) for i, (s, i_d, lat, lon, v) in enumerate(rows)]
    return spark.createDataFrame(
        data, "offset long, ingest_ts timestamp, id string, latitude double, longitude double, speed_kmh double"
    ).withColumn("partition", F.lit(0))


@SETTINGS
@given(st.lists(speedy, min_size=1, max_size=60), st.integers(1, 7))
def test_results_do_not_depend_on_order_or_partitioning(spark, rows, parts):
    df = _readings(spark, rows)
    shuffled = _readings(spark, list(reversed(rows))).repartition(parts)
    for job in (
        lambda d: region.region_speed_stats(d, BOX),
        lambda d: vehicle.vehicle_speed_stats(d),
        lambda d: locations.top_locations(locations.location_freq(d)),
    ):
        assert sorted(job(df).collect()) == sorted(job(shuffled).collect())


@SETTINGS
@given(st.lists(speedy, min_size=1, max_size=60))
def test_cell_counts_add_up(spark, rows):
    df = _readings(spark, rows)
    total = locations.location_freq(df).agg(F.sum("freq")).first()[0] or 0
    assert total == sum(1 for r in rows if r[4] is not None and r[4] <= 120)
    per_vehicle = vehicle.vehicle_cell_freq(df).agg(F.sum("freq")).first()[0]
    assert per_vehicle == len(rows)


field_text = st.text(alphabet=st.sampled_from(list('ab ,"x1.é-')), max_size=8)


@SETTINGS
@given(st.lists(st.lists(field_text, min_size=1, max_size=12), min_size=1, max_size=15))
def test_csv_fields_split_like_the_csv_module(spark, rows):
    import csv
    import io

    from fleetlens.sources.csv_exports import split_fields

    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i long, line string")
    got = {r.i: list(r.fields) for r in df.select("i", split_fields(F.col("line")).alias("fields")).collect()}
    for i, line in enumerate(lines):
        expected = next(csv.reader([line])) if line else []
        assert got[i] == expected, line


@SETTINGS
@given(st.lists(st.floats(min_value=-180, max_value=180, allow_nan=False), min_size=1, max_size=40))
def test_grid_cells_match_decimal_arithmetic(spark, xs):
    import decimal
    import math

    from fleetlens.functions.geo import cell_key, snap_half_ceiling, snap_half_up

    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i long, x double")
    got = df.select(
        "i", snap_half_up(F.col("x")).alias("up"), snap_half_ceiling(F.col("x")).alias("ceil"),
        cell_key(snap_half_ceiling(F.col("x")), snap_half_ceiling(F.col("x"))).alias("key"),
    ).collect()
    for r in got:
        x = xs[r.i]
        up = float(decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_UP))
        ceil = math.floor(x * 100 + 0.5) / 100
        assert r.up == up and r.ceil == ceil
        assert r.key == f"{ceil!r} {ceil!r}"


SPEED_TEXTS = ["12.5", " 12.5 ", "fast", "", "NaN", "Infinity", "-Infinity", "inf", "nan", "1e3", " 42,5",
               "true", ".5", "-0.25", "+7"]
json_value = st.one_of(
    st.none(), st.booleans(), st.integers(-1000, 1000), st.floats(-500, 500).map(lambda x: round(x, 3)),
    st.sampled_from(SPEED_TEXTS), st.text(alphabet="abc XYZ", max_size=5),
    st.just({"k": 1}), st.just([1, 2]),
)
KEYS = ["timestamp", "id", "type", "latitude", "longitude", "speed_kmh", "acceleration", "distance", "odometer", "pos"]
message = st.dictionaries(st.sampled_from(KEYS + ["ts", "hdop"]), json_value, max_size=12)


def _lenient_expected(obj):
    import json
    import re

    out = {}
    for k in KEYS[:3]:
        v = obj.get(k)
        if v is None or isinstance(v, str):
            out[k] = v
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        else:
            out[k] = json.dumps(v, separators=(",", ":"))
    for k in KEYS[3:]:
        v = obj.get(k)
        if isinstance(v, bool) or v is None:
            out[k] = None
        elif isinstance(v, (int, float)):
            out[k] = float(v)
        elif isinstance(v, str) and re.fullmatch(r"\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*", v):
            out[k] = float(v.strip())
        else:
            out[k] = None
    return out


def _strict_expected(obj):
    import re

    if not set(KEYS) <= set(obj):
        return None
    out = {}
    for k in KEYS[:3]:
        v = obj[k]
        if isinstance(v, str):
            out[k] = v
        elif v is None:
            out[k] = "null"
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        elif isinstance(v, (dict, list)):
            out[k] = ""
        else:
            out[k] = str(v)
    for k in KEYS[3:]:
        v = obj[k]
        if isinstance(v, bool):
            out[k] = 1.0 if v else 0.0
        elif isinstance(v, (int, float)):
            out[k] = float(v)
        elif isinstance(v, str):
            t = v.strip()
            java_number = re.fullmatch(r"[+-]?(?:NaN|Infinity|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)", t)
            out[k] = float(t) if java_number else 0.0
        else:
            out[k] = 0.0
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


@SETTINGS
@given(st.lists(message, min_size=1, max_size=25))
def test_decoders_follow_their_rules(spark, objs):
    import json

    from fleetlens.schema import TOPIC_ENVELOPE

    rows = [(None, bytearray(json.dumps(o).encode()), "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, o in enumerate(objs)]
    df = spark.createDataFrame(rows, TOPIC_ENVELOPE).withColumnRenamed("timestamp", "ingest_ts")
    records = df.select("partition", "offset", "ingest_ts", "value")
    lenient = {r.offset: r for r in decode_lenient(records).collect()}
    strict = {r.offset: r for r in decode_strict(records).collect()}
    for i, obj in enumerate(objs):
        expected = _lenient_expected(obj)
        assert all(_same(lenient[i][k], expected[k]) for k in KEYS), (obj, lenient[i], expected)
        want = _strict_expected(obj)
        if want is None:
            assert i not in strict
        else:
            assert all(_same(strict[i][k], want[k]) for k in KEYS), (obj, strict[i], want)
