"""Exact search for the largest inner products, in buckets of vectors of similar length.

Candidates are sorted by length and cut into buckets.  The longest ones give every query a score that its
k-th best cannot fall below.  In each bucket that score becomes a cosine threshold: above one, the
bucket holds nothing for the query; when it is high, the query's largest coordinates rule out most
vectors before products are taken; when it is low, only length does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import written

BUCKET = 4096
#: From this cosine threshold on, a query's FOCUS largest coordinates prune before products are taken.
COORDINATE_COSINE, FOCUS = 0.7, 4
NO_ID = 2**63 - 1
BLOCK = "size int, longest double, row binary, id binary, values binary"


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to BUCKET rows of equal dimension, from rows sorted by dimension and length."""
    for batch in batches:
        size = batch.column("size").to_numpy()
        edges = set((np.flatnonzero(np.diff(size)) + 1).tolist()) | set(range(0, len(size), BUCKET))
        cuts, rows = [*sorted(edges), len(size)], []
        for low, high in zip(cuts, cuts[1:]):
            own = batch.slice(low, high - low)
            values = own.column("vector").flatten().to_numpy()
            rows.append((
                size[low], own.column("length").to_numpy().max(), own.column("row").to_numpy().tobytes(),
                own.column("id").to_numpy().tobytes(), values.tobytes(),
            ))
        types = [pa.int32(), pa.float64(), pa.binary(), pa.binary(), pa.binary()]
        names = ["size", "longest", "row", "id", "values"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def floors(queries: np.ndarray, row: np.ndarray, seeds: np.ndarray, seed_row: np.ndarray, k: int) -> np.ndarray:
    """A score that each query's k-th best reaches among ``seeds`` alone; no bound with too few seeds."""
    if len(seeds) <= k:
        return np.full(len(queries), -np.inf)
    scores = queries @ seeds.T
    scores[row[:, None] == seed_row] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def bucket_best(queries, row, least, vectors, vector_row, longest: float, k: int, ids) -> Iterator[tuple]:
    """Each query's up to ``k`` best vectors of a bucket that reach its least score."""
    length, own = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.nan_to_num(least / (length * longest), nan=-1.0)
        unit = np.nan_to_num(vectors / own[:, None])
    plain = np.flatnonzero((cosine < COORDINATE_COSINE) | (length * longest == 0))
    products = dict(zip(plain.tolist(), queries[plain] @ vectors.T))
    for q in range(len(queries)):
        if q in products:
            near, scores = np.arange(len(vectors)), products[q]
        elif cosine[q] > 1 + 1e-9:
            continue
        else:
            low, near = min(cosine[q], 1.0), np.arange(len(vectors))
            direction = queries[q] / length[q]
            for f in np.argsort(-np.abs(direction))[:FOCUS]:
                reach = np.sqrt(max(0.0, (1 - direction[f] ** 2) * (1 - low**2))) + 1e-9
                # With a cosine of at least ``low``, a coordinate strays from the query's by a bounded angle.
                high = 1.0 if direction[f] >= low else direction[f] * low + reach
                lowest = -1.0 if -direction[f] >= low else direction[f] * low - reach
                near = near[(unit[near, f] <= high) & (unit[near, f] >= lowest)]
            scores = vectors[near] @ queries[q]
        fit = np.flatnonzero((scores >= least[q]) & (vector_row[near] != row[q]))
        if len(fit):
            best = fit[np.lexsort((ids[near[fit]], -scores[fit]))[:k]]
            yield q, near[best], scores[best]


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``query_id, rank, key, score``: the ``k`` largest inner products of each query row.

    Components count as ``floor(scale * x)``.  Every other row is a candidate, repeated rows and ids
    included; ties go to the smaller id, null ids last.  Null vectors and those with a null or non-finite
    component take no part, and only vectors of equal dimension are compared.  Products are exact below 2**53.
    """
    spark = vectors.sparkSession
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(
        vectors.where(F.col(column).isNotNull() & finite).select(
            F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"),
            F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        ).select(
            "*", F.monotonically_increasing_id().alias("row"), F.size("vector").alias("size"),
            F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("length"),
        ),
        "vectors",
    )

    def blocks(df: DataFrame) -> DataFrame:
        by_length = df.repartitionByRange("size", "length", "row").sortWithinPartitions("size", "length")
        # Every block of queries meets every bucket, so neither side is cut finer than that.
        return by_length.coalesce(max(1, -(-df.count() // BUCKET))).mapInArrow(packed, BLOCK)

    seeds = rows.orderBy(F.desc("length"), "row").limit(BUCKET).select("size", "row", "vector").toArrow().to_pylist()
    shared = spark.sparkContext.broadcast(seeds)  # BUCKET rows at any size of the table

    def arrays(size: int, row: bytes, ids: bytes, values: bytes) -> tuple[np.ndarray, ...]:
        return np.frombuffer(row, np.int64), np.frombuffer(ids, np.int64), np.frombuffer(values, np.float64).reshape(-1, size)

    def with_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, needed = [], []
            for block in batch.to_pylist():
                row, _, queries = arrays(block["size"], block["row"], block["id"], block["values"])
                own = [s for s in shared.value if s["size"] == block["size"]]
                seed = np.array([s["vector"] for s in own], np.float64).reshape(-1, block["size"])
                reached = floors(queries, row, seed, np.array([s["row"] for s in own], np.int64), k)
                length = np.linalg.norm(queries, axis=1)
                # A vector shorter than this reaches no query's floor; a query without length has products of zero.
                shortest = np.where(length > 0, reached / np.maximum(length, 1e-300), -np.inf)
                least.append(reached.tobytes())
                needed.append(float(shortest.min()) * (1 - 1e-9))
            columns = [*batch.columns, pa.array(least, pa.binary()), pa.array(needed, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "least", "needed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cell = batch.slice(i, 1).to_pylist()[0]
                if cell["size"] != cell["q_size"] or not cell["size"]:
                    continue
                row, query_id, queries = arrays(cell["q_size"], cell["q_row"], cell["q_id"], cell["q_values"])
                vector_row, ids, values = arrays(cell["size"], cell["row"], cell["id"], cell["values"])
                found = list(bucket_best(queries, row, np.frombuffer(cell["least"]), values, vector_row, cell["longest"], k, ids))
                if found:
                    asked = np.repeat([q for q, _, _ in found], [len(near) for _, near, _ in found])
                    near, scores = np.concatenate([n for _, n, _ in found]), np.concatenate([s for _, _, s in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row[asked]), pa.array(query_id[asked]), pa.array(ids[near]), pa.array(scores.astype(np.int64))],
                        names=["row", "query_id", "id", "score"],
                    )

    queries = blocks(rows.where("asks")).mapInArrow(with_floor, BLOCK + ", least binary, needed double")
    queries = queries.select("least", "needed", *[F.col(c).alias(f"q_{c}") for c in ("size", "row", "id", "values")])
    met = queries.join(blocks(rows), F.col("longest") >= F.col("needed"))
    found = met.mapInArrow(search, "row long, query_id long, id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.nullif("id", F.lit(NO_ID)).alias(key), "score")
