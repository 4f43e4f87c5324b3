"""Clustering, approximate search and conversation repair against plain versions; all rows are made up."""

import hashlib
import math
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import clusters, neighbours, queries, repair
from tests.llm.plain import digest

TURNS = "conv_id long, turn long, role string, text string, place string, piece int"


def odd_vectors(size=6, count=400):
    """Clustered vectors with copies, and rows that hold no usable vector."""
    chance = np.random.default_rng(7)
    centre = chance.normal(size=(5, size))
    rows = [(i, (centre[i % 5] + chance.normal(size=size) * 0.2).astype(np.float32).tolist()) for i in range(count)]
    rows += [(count + i, rows[0][1]) for i in range(60)]  # a common vector
    return rows + [(900, None), (901, [1.0, None] * (size // 2)), (902, [math.nan] * size), (903, [0.0] * size), (904, []), (905, [1.0] * 3), rows[20]]


def frame(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.withColumns({c: F.lit("own") for c in ("cluster", "distance", "near", "row", "id", "size", "shard", "rank", "score")}).repartition(3)


def plain_clusters(rows, k, size, scale, rounds):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(f"3:{r[0]}"), r[1]))[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else c for i, c in enumerate(centroids)]
    found = [(i, *near(v)) for i, v in kept]
    inertia = Counter()
    for _, d, c in found:
        inertia[c] += d
    return Counter((i, c, d, inertia[c], sum(inertia.values()), tuple(centroids[c])) for i, d, c in found)


def test_clusters_equal_a_plain_version(spark):
    rows = odd_vectors()
    found = clusters.cluster_vectors(frame(spark, rows), k=8, size=6, rounds=4)
    assert Counter((*r[:5], tuple(r[5])) for r in found.collect()) == plain_clusters(rows, 8, 6, 1024, 4)


def test_few_or_no_vectors(spark):
    rows = odd_vectors()[:3]
    found = clusters.cluster_vectors(frame(spark, rows), k=8, size=6, rounds=2)
    assert Counter((*r[:5], tuple(r[5])) for r in found.collect()) == plain_clusters(rows, 8, 6, 1024, 2)
    assert clusters.cluster_vectors(frame(spark, []), k=8, size=6).collect() == []
    assert neighbours.nearest_neighbours(frame(spark, []), F.col("vec_id") % 20 == 0).collect() == []


def all_neighbours(rows, k):
    usable = [(i, np.array(v, np.float64)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    best = {}
    for q, (i, vector) in enumerate(usable):
        if i % 20 == 0:
            scores = sorted((-float((v * vector).sum()), j) for r, (j, v) in enumerate(usable) if r != q and len(v) == len(vector))
            best[q] = (i, scores[:k])
    return list(best.values())


@pytest.mark.parametrize("shard_size", [10_000, 100])
def test_neighbours_in_small_tables_are_exact(spark, shard_size):
    """The beam holds more vectors than a small shard has distinct ones nearby."""
    rows = odd_vectors(count=100)
    found = neighbours.nearest_neighbours(frame(spark, rows), F.col("vec_id") % 20 == 0, k=20, shard_size=shard_size).collect()
    expected = [(i, rank, j) for i, scores in all_neighbours(rows, 20) for rank, (_, j) in enumerate(scores, 1)]
    assert Counter((r["query_id"], r["rank"], r["vec_id"]) for r in found) == Counter(expected)


def test_neighbours_of_many_vectors_are_mostly_found(spark):
    chance = np.random.default_rng(1)
    rows = [(i, (v * (1 + i % 3)).tolist()) for i, v in enumerate(chance.normal(size=(3000, 24)).astype(np.float32))]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, shard_size=1500)
    hits = {(r["query_id"], r["vec_id"]): r["score"] for r in found.collect()}
    expected = {(i, j): -s for i, scores in all_neighbours(rows, 20) for s, j in scores}
    assert len(hits) == len(expected) and len(hits.keys() & expected.keys()) >= 0.95 * len(expected)
    assert all(abs(hits[p] - expected[p]) < 1e-9 for p in hits.keys() & expected.keys())


def plain_repair(turns):
    """Report and repaired lines of one conversation, trying every edit of every turn."""
    turns = sorted(((n is not None, n or 0), role or " ", text or " ") if text != "" else ((n is not None, n or 0), role or " ", "") for n, role, text in turns)
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, last, inserted=0):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            for new in follows[last].replace("s", ""):
                cost, edits, lines = best(i + 1 - 1, new, inserted + 1)
                ways.append((cost + 3, "I" + edits, ({"u": "user", "a": "assistant"}[new] + ":", *lines)))
        if i < len(turns):
            _, role, text = turns[i]
            cost, edits, lines = best(i + 1, last)
            ways.append((cost + 4, "D" + edits, lines))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 if faults[i] else 0
                if role[:1] and role[0] in follows[last]:
                    cost, edits, lines = best(i + 1, role[0])
                    ways.append((cost + more, "K" + edits, (f"{role}:{text}", *lines)))
                for new in follows[last].replace("s", ""):
                    cost, edits, lines = best(i + 1, new)
                    ways.append((cost + more + 3, "R" + edits, ({"u": "user", "a": "assistant"}[new] + f":{text}", *lines)))
        return min(ways, default=(10**9, "", ()))

    cost, audit, lines = best(0, "")
    numbers = {n for (given, n), _, _ in turns if given}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest("\n".join(lines)))


def test_repairs_equal_a_plain_search(spark):
    chance = np.random.default_rng(3)
    roles, texts = ["user", "assistant", "system", "tool", None, "user", "assistant"], ["Yes.", "No!", "cut", None, "", "So? \n", "a", "b.", "c.", "d."]
    sizes = [*range(1, 9)] * 12 + [150, 200]
    rows = [
        (conv if conv else None, None if chance.random() < 0.1 else int(chance.integers(0, 2 * size)), roles[chance.integers(7)], texts[chance.integers(10)] if size < 100 or chance.random() < 0.3 else f"{i}.")
        for conv, size in enumerate(sizes) for i in range(size)
    ]
    found = queries.repaired_chats(spark.createDataFrame([(*r, "own", 1) for r in rows], TURNS).repartition(5))
    groups = {}
    for conv, *turn in rows:
        groups.setdefault(conv, []).append(turn)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {conv: plain_repair(turns) for conv, turns in groups.items()}


def test_nothing_to_repair(spark):
    report, repaired = repair.repair_conversations(spark.createDataFrame([], TURNS))
    assert report.collect() == repaired.collect() == []
