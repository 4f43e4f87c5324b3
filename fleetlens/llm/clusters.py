"""Clustering of vectors around centroids, in integers.

Components count as whole steps of ``1 / scale``, so distances and sums are exact and the result does
not depend on partitioning.  Every pass over the vectors is a Spark expression; the driver only sees one row
of sums for each cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import written


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has exactly ``size`` components, all finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def squared_distance(vector: Column, centroid: list[int]) -> Column:
    """Squared Euclidean distance of an integer vector to a literal one."""
    literal = F.array(*[F.lit(c).cast("long") for c in centroid])
    return F.aggregate(F.zip_with(vector, literal, lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda s, x: s + x)


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """``distance, cluster`` of the nearest centroid; ties go to the smaller number."""
    return F.array_min(F.array(*[
        F.struct(squared_distance(vector, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)
    ]))


def first_centroids(rows: DataFrame, k: int, seed: int, key: str) -> list[list[int]]:
    """The vectors of the ``k`` rows whose seeded key hash is smallest: a random but repeatable choice."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    return [r["vector"] for r in rows.orderBy(drawn.asc_nulls_last(), "vector").limit(k).select("vector").collect()]


def moved(assigned: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floored mean of its vectors; one without vectors stays."""
    size = len(centroids[0])
    sums = assigned.groupBy("near.cluster").agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("vector")[i]).alias(f"c{i}") for i in range(size)])
    means = {r["cluster"]: [r[f"c{i}"] // r["n"] for i in range(size)] for r in sums.collect()}
    return [means.get(i, c) for i, c in enumerate(centroids)]


def cluster_vectors(
    vectors: DataFrame, k: int, size: int, scale: int = 1024, rounds: int = 10, seed: int = 3, key: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """``key, cluster, distance, cluster_inertia, inertia, centroid``: the cluster of every usable vector.

    Components count as ``floor(scale * x)`` and distances are squared.  ``cluster_inertia`` and
    ``inertia`` sum them over the cluster and over all vectors; ``centroid`` is the cluster's, in steps.

    Vectors that are null, of another size, or hold a null or non-finite component are left out, and an
    empty table gives an empty result.  Repeated rows count each time.  With fewer than ``k`` vectors there
    are fewer clusters; equal starting vectors leave the later ones empty.  Distances beyond 64 bits
    raise an error.
    """
    steps = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    rows = written(vectors.where(usable(F.col(column), size)).select(key, steps.alias("vector")), "vectors")
    centroids = first_centroids(rows, k, seed, key)
    for _ in range(rounds if centroids else 0):
        centroids = moved(rows.withColumn("near", nearest(F.col("vector"), centroids)), centroids)
    near = nearest(F.col("vector"), centroids or [[0] * size])
    assigned = written(rows.select(key, near.alias("near")).select(key, "near.cluster", "near.distance"), "assigned")
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}

    def of_cluster(values: dict[int, Column], kind: str) -> Column:
        chosen = reduce(lambda c, item: c.when(F.col("cluster") == item[0], item[1]), values.items(), F.when(F.lit(False), F.lit(None)))
        return chosen.cast(kind)

    return assigned.select(
        key, "cluster", "distance",
        of_cluster({c: F.lit(n) for c, n in inertia.items()}, "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster({c: F.array(*map(F.lit, centroids[c])) for c in inertia}, "array<long>").alias("centroid"),
    )
