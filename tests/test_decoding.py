"""The two decoders on bad messages, and the text form of message bytes.

Every message here, including the malformed ones and the invalid UTF-8 bytes, is made up
for the test.
"""

import json

import pytest

from fleetlens.functions.decode import decode_lenient, decode_strict, strict_rejects
from fleetlens.sources.topic import topic_records, topic_text_records
from tests.messages import frame, reading, record

BASE = reading()


def variant(**change):
    value = dict(BASE)
    for key, new in change.items():
        if new is KeyError:
            value.pop(key)
        else:
            value[key] = new
    return value


CASES = {
    "plain": variant(),
    "extra_key": variant(hdop=0.9, diag="x" * 9000),
    "speed_quoted": variant(speed_kmh="12.5"),
    "speed_padded": variant(speed_kmh=" 12.5 "),
    "speed_word": variant(speed_kmh="fast"),
    "speed_null": variant(speed_kmh=None),
    "speed_true": variant(speed_kmh=True),
    "speed_nan_text": variant(speed_kmh="NaN"),
    "speed_decimal_comma": variant(speed_kmh=" 42,5"),
    "speed_missing": variant(speed_kmh=KeyError),
    "odometer_missing": variant(odometer=KeyError),
    "id_null": variant(id=None),
    "id_number": variant(id=7),
    "id_padded": variant(id="a "),
    "type_object": variant(type={"k": 1}),
    "lat_quoted": variant(latitude="41.5"),
    "speed_suffix": variant(speed_kmh="42d"),
    "speed_hexadecimal": variant(speed_kmh="0x1p3"),
    "speed_true_text": variant(speed_kmh="true"),
}
BROKEN = {"not_json": "not json", "array": "[1]", "empty": "", "null": "null", "cut": '{"timestamp": "2024',
          "trailing_text": json.dumps(BASE) + " x", "two_objects": json.dumps(BASE) * 2, "extra_brace": json.dumps(BASE) + "}",
          "single_quotes": str(BASE), "bare_nan": json.dumps(variant(speed_kmh=float("nan")))}


@pytest.fixture(scope="module")
def records(spark):
    rows = []
    names = list(CASES) + list(BROKEN)
    for offset, name in enumerate(names):
        value = CASES.get(name, BROKEN.get(name))
        rows.append(record(value if isinstance(value, str) else json.dumps(value), offset, offset))
    df = topic_records(frame(spark, rows))
    return names, df


def by_offset(df, names):
    return {names[r.offset]: r for r in df.collect()}


def test_lenient(records):
    names, df = records
    got = by_offset(decode_lenient(df), names)
    assert len(got) == len(names)
    speed = {n: got[n].speed_kmh for n in names}
    assert speed["plain"] == speed["extra_key"] == 9.5
    assert speed["speed_quoted"] == speed["speed_padded"] == 12.5
    for n in ["speed_word", "speed_null", "speed_true", "speed_nan_text", "speed_decimal_comma", "speed_missing",
              "speed_suffix", "speed_hexadecimal", "speed_true_text"]:
        assert speed[n] is None, n
    assert got["odometer_missing"].speed_kmh == 9.5 and got["odometer_missing"].odometer is None
    assert got["id_null"].id is None
    assert got["id_number"].id == "7"
    assert got["id_padded"].id == "a "
    assert got["type_object"].type == '{"k":1}'
    assert got["lat_quoted"].latitude == 41.5
    for n in BROKEN:
        assert got[n].id is None and got[n].speed_kmh is None and got[n].timestamp is None, n


def test_strict(records):
    names, df = records
    got = by_offset(decode_strict(df), names)
    dropped = {"speed_missing", "odometer_missing"} | set(BROKEN)
    assert set(got) == set(names) - dropped
    speed = {n: got[n].speed_kmh for n in got}
    assert speed["plain"] == speed["extra_key"] == 9.5
    assert speed["speed_quoted"] == speed["speed_padded"] == 12.5
    assert speed["speed_word"] == speed["speed_null"] == speed["speed_decimal_comma"] == 0.0
    assert speed["speed_suffix"] == speed["speed_hexadecimal"] == speed["speed_true_text"] == 0.0
    assert speed["speed_true"] == 1.0
    assert speed["speed_nan_text"] != speed["speed_nan_text"]
    assert got["id_null"].id == "null"
    assert got["id_number"].id == "7"
    assert got["type_object"].type == ""


def test_strict_rejects_complement(records):
    names, df = records
    kept = {r.offset for r in decode_strict(df).select("offset").collect()}
    rejected = {r.offset for r in strict_rejects(df).select("offset").collect()}
    assert kept.isdisjoint(rejected)
    assert kept | rejected == set(range(len(names)))


def test_text_of_invalid_utf8(spark):
    raw = b'{"timestamp": "2024-01-01 00:00:00", "id": "a", "type": "\xffcar"}'
    rows = [record(None, 0, 0, raw=raw), record(None, 1, 1, raw=b""), record(None, 2, 2, raw=b"ok")]
    df = frame(spark, rows)
    text = {r.offset: r.value for r in topic_text_records(df).collect()}
    assert text == {0: raw.decode("utf-8", "replace"), 1: "", 2: "ok"}
    typed = decode_lenient(topic_records(df)).where("offset = 0").collect()[0]
    assert typed.type == "�car" and typed.id == "a"


def test_quarantine_tables_hold_the_rejects(spark, records, scratch):
    from fleetlens.sinks.quarantine import quarantine_bad_lines, quarantine_strict_rejects

    names, df = records
    table = quarantine_strict_rejects(df, f"{scratch}/rejects")
    assert sorted(names[r.offset] for r in table.collect()) == sorted(
        ["speed_missing", "odometer_missing"] + list(BROKEN))
    lines = spark.createDataFrame([("f.csv", 1, "h"), ("f.csv", 2, "a,b")], "file_name string, line_no long, line string")
    assert [tuple(r) for r in quarantine_bad_lines(lines, f"{scratch}/bad").collect()] == [("f.csv", 2, "a,b")]


def test_utf8_text_replaces_like_python(spark):
    import random

    from pyspark.sql import functions as F

    from fleetlens.functions.decode import utf8_text

    # Made-up byte strings mixing valid, truncated, overlong and surrogate sequences.
    pool = [b"a", b"\xff", b"\xfe", b"\xc3\xa9", b"\xc3", b"\xe2\x82\xac", b"\xe2\x82", b"\xf0\x9f\x98\x80",
            b"\xf0\x9f", b"\xed\xa0\x80", b"\xc0\xaf", b"\x80", b"\xf4\x90\x80\x80", b"\xe0\x80\xaf"]
    rng = random.Random(3)
    samples = [b"".join(rng.choice(pool) for _ in range(rng.randrange(1, 6))) for _ in range(2000)]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(samples)], "i long, b binary")
    got = {r.i: r.s for r in df.select("i", utf8_text(F.col("b")).alias("s")).collect()}
    assert all(got[i] == b.decode("utf-8", "replace") for i, b in enumerate(samples))


def test_the_last_value_of_a_repeated_key_counts(spark):
    text = json.dumps(BASE)[:-1] + ', "id": "b", "speed_kmh": 3, "diag": {"k": 1, "k": 2}}'
    df = topic_records(frame(spark, [record(text, 0, 0)]))
    for decoded in (decode_lenient(df), decode_strict(df)):
        assert [(r.id, r.speed_kmh) for r in decoded.collect()] == [("b", 3.0)]
