"""The approximate busiest pairs stay within their error bounds on skewed made-up input."""

import datetime as dt
import random


from fleetlens.operators.approx import top_locations_approx
from fleetlens.operators.locations import location_freq


def test_bounds_hold_on_skewed_pairs(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(6000):
        if rng.random() < 0.3:  # a few hot cells in hot windows
            sec, lat, lon = rng.choice([(0, 41.581, -93.62), (10, 41.582, -93.61), (20, 41.583, -93.6)]), None, None
            sec, lat, lon = sec
        else:
            sec, lat, lon = rng.randrange(0, 600), round(rng.uniform(41.5, 41.7), 3), round(rng.uniform(-93.7, -93.5), 3)
        rows.append((i % 4, i, base + dt.timedelta(seconds=sec), lat, lon, rng.uniform(0, 150)))
    df = spark.createDataFrame(
        rows, "partition int, offset long, ingest_ts timestamp, latitude double, longitude double, speed_kmh double"
    ).repartition(4)
    epsilon = 0.01
    exact = {(r.start, r.latitude, r.longitude): r.freq for r in location_freq(df).collect()}
    n = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    f5 = ranked[4]
    got = top_locations_approx(df, epsilon=epsilon, counters=int(1 / epsilon)).collect()
    assert len(got) == min(5, len(exact))
    keys = {(r.start, r.latitude, r.longitude) for r in got}
    assert len(keys) == len(got)
    for r in got:
        true = exact[(r.start, r.latitude, r.longitude)]
        assert abs(r.freq - true) <= epsilon * n
        assert true >= f5 - 2 * epsilon * n
    for pair, f in exact.items():
        if f > f5 + 2 * epsilon * n:
            assert pair in keys
