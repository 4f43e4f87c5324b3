"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import written


def _nearest(links: DataFrame, both: bool) -> DataFrame:
    """Relink each node's larger neighbours (or, one-sided, its smaller ones) to its least neighbour.

    Links have ``a > b``.  The least neighbour is a pre-aggregated minimum and comes back by a join,
    so a hub's links are never gathered in one place.
    """
    if both:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``: longs); root is the least node reachable.

    Alternates the two relinking steps until every link joins a node to its root.  Each round is
    written to the shared folder, which also cuts the lineage.  Links to oneself give no node.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = written(links, "links")
    while True:
        roots = links.select(F.col("b").alias("a")).distinct()
        if links.join(roots, "a", "left_semi").isEmpty() and links.groupBy("a").count().where("count > 1").isEmpty():
            break
        links = written(_nearest(_nearest(links, both=True), both=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
