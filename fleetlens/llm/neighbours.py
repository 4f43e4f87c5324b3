"""Approximate nearest neighbours by inner product, on graphs of vectors.

Vectors are dealt at random to shards.  In each shard a directed graph is built: every vector is looked up by
a greedy search among those already in the graph, the vectors met on the way are its proposed neighbours,
and relaxed pruning keeps those that no kept neighbour stands in front of.  Queries then walk every
shard's graph with a beam, and the best vectors of all shards are merged.

Graph searches need a distance, so each vector gets one more component that brings all of them to the same
length; the nearest vector is then that of the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import written

SHARD = 8192
#: Most edges of a vector; how much nearer to a kept neighbour than to the vector itself another must be to be
#: pruned; vectors a search keeps in view while the graph grows and for a query, and how many it follows at once.
DEGREE, SLACK, GROWTH_BEAM, BEAM, STEP = 32, 1.2, 32, 128, 4
BLOCK = 1024
NO_ID = 2**63 - 1
GRAPH = "size int, rows binary, ids binary, copies binary, vectors binary, edges binary"


class Graph:
    """A directed graph over ``points``; ``edges`` has DEGREE columns, unused ones hold ``len(points)``."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None):
        lengths = np.einsum("ij,ij->i", points, points)
        far = np.sqrt(np.maximum(lengths.max(initial=0.0) - lengths, 0.0))
        self.n = len(points)
        # One more row stands for a missing neighbour.
        self.points = np.vstack([np.column_stack([points, far]), np.zeros((1, points.shape[1] + 1))]).astype(np.float32)
        self.squares = np.einsum("ij,ij->i", self.points, self.points)
        self.order = np.random.default_rng(self.n).permutation(self.n)
        self.edges = self.grown() if edges is None else edges

    def search(self, queries: np.ndarray, edges: np.ndarray, beam: int, known: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points found for each query, and all points whose neighbours were looked at.

        The search starts from the first of the ``known`` points, which lie at random, so that it reaches groups
        far from all others.  All queries advance together, each following the STEP nearest points not
        followed yet.
        """
        count, rows = len(queries), np.arange(len(queries))
        ids, near = np.full((count, beam), self.n), np.full((count, beam), np.inf, np.float32)
        followed = np.zeros((count, beam), bool)
        seen = np.full((count, self.n + 1), -1, np.int16)
        starts = self.order[: min(beam, known)]
        seen[:, [*starts, self.n]] = 0
        ids[:, : len(starts)], near[:, : len(starts)] = starts, self.squares[starts] - 2 * (queries @ self.points[starts].T)
        passed = []
        while len(rows):
            waiting = np.where(followed[rows], np.inf, near[rows])
            pick = np.argpartition(waiting, STEP, axis=1)[:, :STEP]
            ready = np.isfinite(np.take_along_axis(waiting, pick, 1))
            going = ready.any(axis=1)
            rows, pick, ready = rows[going], pick[going], ready[going]
            if not len(rows):
                break
            at = np.where(ready, ids[rows[:, None], pick], self.n)
            passed.append(np.full((count, STEP), self.n))
            passed[-1][rows] = at
            followed[rows[:, None], pick] = True
            new = edges[at].reshape(len(rows), -1)
            columns = np.broadcast_to(np.arange(1, new.shape[1] + 1, dtype=np.int16), new.shape)
            fresh = seen[rows[:, None], new] < 0
            seen[rows[:, None], new] = np.where(fresh, columns, 0)
            fresh &= seen[rows[:, None], new] == columns  # a point that two neighbours share counts once
            distance = self.squares[new] - 2 * (self.points[new] @ queries[rows][:, :, None])[..., 0]
            both = np.hstack([near[rows], np.where(fresh, distance, np.inf)])
            best = np.argpartition(both, beam, axis=1)[:, :beam]
            near[rows] = np.take_along_axis(both, best, 1)
            ids[rows] = np.take_along_axis(np.hstack([ids[rows], new]), best, 1)
            followed[rows] = np.take_along_axis(np.hstack([followed[rows], np.zeros(new.shape, bool)]), best, 1)
        return ids, np.hstack(passed)

    def pruned(self, own: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """For each point of ``own``, DEGREE of its ``proposed`` neighbours, diverse ones first."""
        points = self.points[proposed]
        distance = ((points - self.points[own][:, None]) ** 2).sum(axis=2)
        open_ = (proposed < self.n) & (proposed != own[:, None])
        squares = self.squares[proposed]
        between = squares[:, :, None] + squares[:, None] - 2 * points @ points.transpose(0, 2, 1)
        kept, usable, rows = np.zeros(proposed.shape, bool), open_.copy(), np.arange(len(own))
        for _ in range(DEGREE):
            left = np.where(open_, distance, np.inf)
            pick = left.argmin(axis=1)
            there = open_[rows, pick]
            if not there.any():
                break
            kept[rows, pick] |= there
            open_ &= SLACK**2 * between[rows, pick] > distance
            open_[rows, pick] = False
        # Free places go to the nearest of the pruned ones.
        order = np.lexsort((np.where(usable, distance, np.inf), ~kept))[:, :DEGREE]
        edges = np.full((len(own), DEGREE), self.n)
        edges[:, : order.shape[1]] = np.where(np.take_along_axis(usable, order, 1), np.take_along_axis(proposed, order, 1), self.n)
        return edges

    def grown(self) -> np.ndarray:
        """Edges of a graph that takes in the points in random order, in batches that double."""
        edges = np.full((self.n + 1, DEGREE), self.n)
        done = 1
        while done < self.n:
            own = self.order[done : done + min(BLOCK, done)]
            _, met = self.search(self.points[own], edges, GROWTH_BEAM, done)
            done += len(own)
            edges[own] = self.pruned(own, met)
            self.link_back(own, edges)
        return edges

    def link_back(self, own: np.ndarray, edges: np.ndarray) -> None:
        """Give each new neighbour of ``own`` an edge back, pruning where there are too many."""
        source, target = np.repeat(own, DEGREE), edges[own].ravel()
        source, target = source[target < self.n], target[target < self.n]
        distance = ((self.points[source] - self.points[target]) ** 2).sum(axis=1)
        order = np.lexsort((distance, target))
        source, target = source[order], target[order]
        heads, first, sizes = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, sizes)
        near = place < DEGREE  # the nearest new sources of a popular point are enough to choose from
        incoming = np.full((len(heads), DEGREE), self.n)
        incoming[np.repeat(np.arange(len(heads)), sizes)[near], place[near]] = source[near]
        for low in range(0, len(heads), BLOCK):
            part = slice(low, low + BLOCK)
            proposed = np.hstack([edges[heads[part]], incoming[part]])
            proposed.sort(axis=1)
            proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = self.n
            edges[heads[part]] = self.pruned(heads[part], proposed)


def built(shard: pa.Table, k: int) -> pa.Table:
    """The graph of one shard.  Equal vectors are one point, which lists its ``k + 1`` smallest ids."""
    size = shard.column("size")[0].as_py()
    vectors = shard.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
    rows, ids = shard.column("row").to_numpy(), shard.column("id").to_numpy()
    points, point_of = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((rows, ids, point_of.ravel()))
    sizes = np.bincount(point_of.ravel())
    place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    listed = order[place <= k]
    copies = np.minimum(sizes, k + 1).astype(np.int64)
    edges = Graph(points).edges.astype(np.int32)
    columns = [[size], *([x.tobytes()] for x in (rows[listed], ids[listed], copies, points, edges))]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32()] + [pa.binary()] * 5)], names=["size", "rows", "ids", "copies", "vectors", "edges"])


def best(found: list[tuple[np.ndarray, ...]], k: int) -> list[np.ndarray]:
    """The first ``k`` of each query among ``query row, query id, id, score``."""
    row, query, ids, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((ids, -score, row))
    place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    first = order[place < k]
    return [c[first] for c in (row, query, ids, score)]


def walked(queries: np.ndarray, row: np.ndarray, query_id: np.ndarray, shard: dict, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows found in one shard for each query, with exact scores."""
    points = np.frombuffer(shard["vectors"]).reshape(-1, shard["size"])
    copies, rows, ids = (np.frombuffer(shard[c], np.int64) for c in ("copies", "rows", "ids"))
    starts = np.cumsum(copies) - copies
    graph = Graph(points, np.frombuffer(shard["edges"], np.int32).reshape(-1, DEGREE))
    for low in range(0, len(queries), BLOCK):
        own = queries[low : low + BLOCK]
        near, _ = graph.search(np.column_stack([own, np.zeros(len(own))]).astype(np.float32), graph.edges, BEAM, graph.n)
        asked, slot = np.nonzero(near < graph.n)
        point = near[asked, slot]
        score = (own[asked] * points[point]).sum(axis=1)
        times = copies[point]
        listed = np.repeat(starts[point] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        asked, score = np.repeat(asked, times) + low, np.repeat(score, times)
        other = rows[listed] != row[asked]
        yield best([(row[asked][other], query_id[asked][other], ids[listed][other], score[other])], k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, shard_size: int = SHARD, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``query_id, rank, key, score``: the ``k`` nearest found for each query row, nearest first.

    Nearness is the inner product of the vectors as stored, in double precision; ties go to the smaller id,
    null ids last.  Every other row is a candidate, repeated rows and ids included.  Null, empty and zero
    vectors and those with a null or non-finite component take no part; only vectors of equal size are
    compared.  An empty table gives an empty result.  The search is approximate: it may miss near vectors,
    but the scores of those found are exact.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(
        vectors.where(finite & F.exists(column, lambda x: x != 0)).select(
            F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), F.col(column).cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"), F.size(column).alias("size"),
        ),
        "vectors",
    )
    shards = max(1, -(-rows.count() // shard_size))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    graphs = written(dealt.groupBy("size", "shard").applyInArrow(lambda shard: built(shard, k), GRAPH), "graphs")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for own in np.unique(size):
                part = batch.filter(pa.array(size == own))
                values = [pa.array([own], pa.int32())]
                values += [pa.array([part.column(c).to_numpy().tobytes()], pa.binary()) for c in ("row", "id")]
                values.append(pa.array([part.column("vector").flatten().to_numpy().tobytes()], pa.binary()))
                yield pa.RecordBatch.from_arrays(values, names=["q_size", "q_row", "q_id", "q_vectors"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                pair = batch.slice(i, 1).to_pylist()[0]
                if pair["size"] == pair["q_size"]:
                    row, query_id = np.frombuffer(pair["q_row"], np.int64), np.frombuffer(pair["q_id"], np.int64)
                    queries = np.frombuffer(pair["q_vectors"]).reshape(-1, pair["size"])
                    found += walked(queries, row, query_id, pair, k)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in best(found, k)], names=["row", "query_id", "id", "score"])

    asking = rows.where("asks")
    # Every block of queries meets every shard, so the blocks are filled first.
    blocks = asking.coalesce(max(1, -(-asking.count() // shard_size))).mapInArrow(packed, "q_size int, q_row binary, q_id binary, q_vectors binary")
    found = blocks.crossJoin(graphs).mapInArrow(search, "row long, query_id long, id long, score double")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.nullif("query_id", F.lit(NO_ID)).alias("query_id"), "rank", F.nullif("id", F.lit(NO_ID)).alias(key), "score")
