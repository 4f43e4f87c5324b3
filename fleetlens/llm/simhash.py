"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

For radius r, each fingerprint bit gets a non-zero vector of r + 1 bits.  Table v, for each non-zero v,
keeps the bits whose vector has an odd product with v.  Any r bits leave some v orthogonal to all of
their vectors, so two fingerprints that differ in r bits or fewer agree in that table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from fleetlens.llm.tables import others_aside, written
from fleetlens.llm.words import slices, with_columns
from fleetlens.operators.graph import components

LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, the bits set in over half of its hashes ``hashes[bounds[i]:bounds[i + 1]]``."""
    sizes = np.diff(bounds)
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    # Bytes count up to 255 each, so sums run over at most 255 hashes before they are widened.
    cuts = np.concatenate([np.arange(low, high, 255) for low, high in zip(bounds[full], bounds[full + 1])])
    firsts = np.searchsorted(cuts, bounds[full])
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), firsts, axis=0)
        for lane in range(8):
            over = 2 * counts[:, lane] > sizes[full]
            out[full[over]] |= np.uint64(1 << (8 * lane + bit))
    return out


def fingerprints(column: pa.Array, length: int) -> np.ndarray:
    """A SimHash of each text's shingles of ``length`` lower-cased words; zero without words."""
    hashes, bounds = [], [0]
    for text in column.to_pylist():
        words = (text or "").encode().lower().split()
        if words:
            joined = b" ".join(words)
            starts = np.cumsum([0, *map(len, words)][:-1]) + np.arange(len(words))
            ends = starts + np.fromiter(map(len, words), np.int64, len(words))
            size = min(length, len(words))
            spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
            hashes += [xxhash.xxh64_intdigest(joined[low:high], 42) for low, high in spans]
        bounds.append(len(hashes))
    return majority_bits(np.array(hashes, np.uint64), np.array(bounds))


def with_fingerprint(docs: DataFrame, length: int = 4) -> DataFrame:
    """``docs`` plus ``simhash``, a 64-bit fingerprint held in a long; null text counts as empty."""
    docs = docs.drop("simhash")
    schema = StructType([*docs.schema.fields, StructField("simhash", LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield with_columns(batch, arrow, simhash=fingerprints(batch.column("text"), length).view(np.int64))

    return docs.mapInArrow(run, schema)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which every pair of 64-bit values within ``radius`` agrees on at least one."""
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(64)]
    return [
        sum(1 << bit for bit, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For distinct fingerprints, the first index of the group each belongs to.

    A search outward from one fingerprint compares only with those not reached yet, so a dense group
    costs little more than one comparison each, and no list of pairs is made.
    """
    group, left = np.arange(len(values)), np.arange(len(values))
    while len(left) > 1:
        root, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.zeros(len(left), bool)
            for value in values[frontier]:
                open_ = np.flatnonzero(~near)
                if not len(open_):
                    break
                near[open_] = np.bitwise_count(values[left[open_]] ^ value) <= radius
            frontier, left = left[near], left[~near]
            group[frontier] = root
    return group


def bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (mask, key), over batches sorted by them."""
    names = ["mask", "key", "simhash"]
    rest = [np.zeros(0, np.int64)] * 3

    def links(mask: np.ndarray, key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero((np.diff(mask) != 0) | (np.diff(key) != 0)) + 1
        starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(key)]])
        pair = starts[ends - starts == 2]
        pair = pair[np.bitwise_count((value[pair] ^ value[pair + 1]).view(np.uint64)) <= radius]
        a, b = [value[pair]], [value[pair + 1]]
        for low, high in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
            own = value[low:high]
            group = linked(own.view(np.uint64), radius)
            moved = group != np.arange(len(own))
            a.append(own[group[moved]])
            b.append(own[moved])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], names=["a", "b"])

    for batch in batches:
        rows = [np.concatenate([r, batch.column(n).to_numpy(zero_copy_only=False)]) for r, n in zip(rest, names)]
        same = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]) if len(rows[0]) else np.zeros(0, bool)
        cut = int(np.argmax(same)) if len(same) else 0  # the last run may go on in the next batch
        if cut:
            yield links(*(r[:cut] for r in rows))
        rest = [r[cut:] for r in rows]
    if len(rest[0]) > 1:
        yield links(*rest)


def near_groups(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Groups of the fingerprints in ``prints.simhash`` that chains of links within ``radius`` bits join.

    Returns ``simhash, root`` for every fingerprint in a group of two or more different ones; equal
    fingerprints count once, so copies add no work here.
    """
    tables = F.array(*[
        F.struct(F.lit(i).cast("long").alias("mask"), F.col("simhash").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("key"))
        for i, mask in enumerate(covering_masks(radius))
    ])
    keyed = prints.select("simhash").distinct().select("simhash", F.explode(tables).alias("t")).select("t.mask", "t.key", "simhash")
    links = (
        keyed.repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
        .mapInArrow(lambda batches: bucket_links(batches, radius), "a long, b long")
    )
    return components(links).select(F.col("node").alias("simhash"), "root")


def near_duplicates(docs: DataFrame, length: int = 4, radius: int = 4, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``simhash`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; ``component_id`` is
    the smallest id that chains of links reach.  Texts without words share the fingerprint zero.  A null
    id is never the smallest unless the group has no other; repeated rows keep one result row each.
    """
    prints = written(with_fingerprint(docs.select(id_column, "text"), length).drop("text"), "fingerprints")
    least = prints.groupBy("simhash").agg(F.min(id_column).alias("least"))
    rooted = least.join(near_groups(prints, radius), "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.select("simhash", "root").join(smallest, "root").select("simhash", "component_id")
    return prints.join(groups, "simhash", "left").select(id_column, "simhash", "component_id")


def one_of_each_group(docs: DataFrame, length: int = 4, radius: int = 4, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest id (nulls last)."""

    def change(docs: DataFrame) -> DataFrame:
        prints = written(with_fingerprint(docs, length), "fingerprinted")
        groups = near_groups(prints.select("simhash"), radius)
        rooted = prints.join(groups, "simhash", "left").withColumn("__group", F.coalesce("root", "simhash"))
        order = Window.partitionBy("__group").orderBy(F.col(id_column).asc_nulls_last(), F.xxhash64("text"))
        return rooted.withColumn("__place", F.row_number().over(order)).where("__place = 1")

    return others_aside(docs, change, (id_column, "text"))
