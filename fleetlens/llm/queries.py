"""Corpus jobs over a folder of tables: each reads its whole table and reports one row per item."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    bpe, chat, clusters, licenses, neighbours, packing, pages, personal, quality, repair, repeats, search, simhash,
)
from fleetlens.llm.tables import table


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule figures and verdict of every document."""
    scored = quality.apply_line_rules(table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", *quality.MEASURES, "base_failed", "kept", "n_lost_words")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), length=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(table(spark, folder, "documents").select("doc_id", "text"), tokenizer, size=2048)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those removed in passages of 35 words that occur again, and what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    left = repeats.remove_repeats(docs, length=35, keep_spacing=False)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(kind.name) for kind in personal.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(order: int) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == order)).cast("long").alias(f"n_{personal.KINDS[order].name}")

    sure = F.filter("personal", lambda s: s["sure"])
    counts = [number(i) for i, kind in enumerate(personal.KINDS) if kind.base]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))


def ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    return bpe.load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    vocabulary = ranks()
    decoded = bpe.decode(bpe.encode(table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    scanned = licenses.scan_licenses(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["first"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, read back from its token ids and loss mask."""
    vocabulary = ranks()
    read = chat.read_chats(chat.format_chats(turns, vocabulary), vocabulary)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = table(spark, folder, "embeddings")
    return search.top_products(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return pages.extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def line_digests(lines: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: a digest of each conversation's lines, joined by line feeds.

    ``lines`` has ``conv_id, piece, number, line``; they are read in order and never put together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or key != own:
                    if digest is not None:
                        done.append((own, digest.hexdigest()))
                    own, digest = key, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([own], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "number").select("conv_id", "line")
    return ordered.mapInArrow(run, "conv_id long, repaired_sha256 string")


def repaired_chats(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired turns of every conversation."""
    report, repaired = repair.repair_conversations(turns)
    lines = repaired.select("conv_id", "piece", "number", F.concat_ws(":", "role", "text").alias("line"))
    digests = line_digests(lines).withColumnRenamed("conv_id", "own")
    joined = report.join(digests, F.col("conv_id").eqNullSafe(F.col("own")), "left").drop("own")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of 64 components after ten rounds around eight centroids."""
    found = clusters.cluster_vectors(table(spark, folder, "embeddings"), k=8, size=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
