"""License notices in texts, found by diagonal voting.

Every run of two words of every text is joined by its hash to the places it has in known notices.  A
notice that stands in a text puts its matches on one diagonal (text place less notice place); inserted
or lost words shift it by a little, so neighbouring diagonals are merged before spans are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.words import Texts, byte_class, pieces, slices, texts_of

GRAM = 2
#: Words are ASCII letters and digits and all other characters beyond ASCII.
LETTERS = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

#: Phrases that count wherever their words stand next to each other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening words of well-known licenses and usual notices, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software": "bsl-1.0",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "free software you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "free software you can redistribute it and or modify it under the same terms as perl itself": "perl",
    "under the terms of the artistic license": "artistic",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nc nd": "cc-by-nc-nd",
    "licensed under cc by nc sa": "cc-by-nc-sa",
    "licensed under cc by nd": "cc-by-nd",
    "licensed under cc by sa": "cc-by-sa",
    "this software is provided as is without any express or implied warranty in no event will the authors be held liable": "zlib",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Words that tell a license from others with a like notice; no notice is found without its own.
NAMES = set("apache 2 mit organization gnu general lesser affero perl artistic mozilla nc nd sa".split())
#: A notice may gain this many words, and lose one of each WORDS_A_LOSS up to as many; with this share of its word
#: pairs it may lose any but NAMES.
MAX_SHIFT, WORDS_A_LOSS, MIN_SHARE = 3, 5, 0.75
#: Notices that share more words than this are read as one, that of which most is there.
SHARED_WORDS = 2


def words_of(column: pa.Array):
    texts = texts_of(column)
    return pieces(Texts(LOWER[texts.data], texts.offsets), LETTERS)


def template_places() -> list[tuple[int, int, int, int]]:
    """Template number, its number of word pairs, place and hash of each pair."""
    texts = [*PHRASES, *NOTICES]
    words = words_of(pa.array(texts))
    first, hashes = words.runs(GRAM)
    row = words.row[first]
    place = first - np.searchsorted(words.row, row)
    pairs = np.bincount(row)[row]
    return list(zip(row.tolist(), pairs.tolist(), place.tolist(), hashes.view(np.int64).tolist()))


def word_pairs(docs: DataFrame, with_pairs: bool, key: str) -> DataFrame:
    """Each text's two identifying hashes and number of words, or the hashes of all its word pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            if with_pairs:
                first, hashes = words.runs(GRAM)
                # A text's last word starts no pair, so pairs stay numbered by their first word.
                bounds = np.searchsorted(words.row[first], np.arange(batch.num_rows + 1))
                last = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                kept = ["__a", "__b"]
            else:
                last, kept = pa.array(np.bincount(words.row, minlength=batch.num_rows)), [key, "__a", "__b"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), last], names=[*kept, "found"])

    hashed = docs.select(key, "text", F.xxhash64("text").alias("__a"), F.xxhash64(F.lit("text"), F.col("text")).alias("__b"))
    if with_pairs:
        return hashed.mapInArrow(run, "__a long, __b long, found array<long>")
    return hashed.mapInArrow(run, hashed.drop("text").schema.add("found", "long"))


def notice_spans(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Verified spans by text: ``template, first, last`` (words from 0) and ``share`` of pairs found."""
    templates = docs.sparkSession.createDataFrame(template_places(), "template long, pairs long, place long, pair long")
    pairs = word_pairs(docs, True, key).select("__a", "__b", F.posexplode("found").alias("at", "pair"))
    text = ["__a", "__b", "template", "pairs"]
    # The templates are a fixed table of a few hundred rows.
    hits = pairs.join(F.broadcast(templates), "pair").select(*text, "place", F.col("at").cast("long").alias("at")).distinct()
    diagonals = hits.groupBy(*text, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.expr("bit_or(shiftleft(3L, cast(place as int)))").alias("words"),  # a bit for each word of the notice
    )
    order = Window.partitionBy(*text).orderBy("diagonal")
    shift = F.when(F.col("template") < len(PHRASES), 0).otherwise(MAX_SHIFT)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > shift, F.lit(True))
    merged = (
        diagonals.withColumn("new", apart.cast("int"))
        .withColumn("group", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*text, "group")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), (F.max("last") + 1).alias("last"), F.bit_or("words").alias("words"))
    )
    share = F.least(F.col("votes") / F.col("pairs"), F.lit(1.0))
    whole = (F.col("template") < len(PHRASES)) & (F.col("votes") == F.col("pairs"))
    size = F.col("pairs") + 1
    own_names = [sum(1 << i for i, word in enumerate(text.split()) if word in NAMES) for text in [*PHRASES, *NOTICES]]
    names = F.get(F.array(*[F.lit(bits).cast("long") for bits in own_names]), F.col("template").cast("int"))
    lost = size - F.bit_count("words")
    few = lost <= F.least(F.floor(size / WORDS_A_LOSS), F.lit(MAX_SHIFT))
    named = F.col("words").bitwiseAND(names) == names
    near = (F.col("template") >= len(PHRASES)) & named & (few | (share >= MIN_SHARE)) & (F.col("last") - F.col("first") <= F.col("pairs") + MAX_SHIFT)
    verified = merged.where(whole | near).select("__a", "__b", "template", "votes", "first", "last", share.alias("share"))
    return fullest(verified).select("__a", "__b", "template", "first", "last", "share")


def fullest(spans: DataFrame) -> DataFrame:
    """``spans`` without the notices that overlap one of which more is there; exact phrases all stay."""
    kind = ["__a", "__b", "phrase"]
    order = Window.partitionBy(*kind).orderBy("first", "last", "template")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") + SHARED_WORDS > before, F.lit(True))
    grouped = (
        spans.withColumn("phrase", F.col("template") < len(PHRASES)).withColumn("apart", apart.cast("int"))
        .withColumn("place", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    most = F.max("votes").over(Window.partitionBy(*kind, "place"))
    return grouped.withColumn("most", most).where(F.col("phrase") | (F.col("votes") == F.col("most")))


def scan_licenses(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key, n_words, spans``, an array of ``label, base, first, last, share``.

    ``base`` marks the exact phrases.  A null or empty text has no words and no spans; equal texts share
    their findings, and repeated rows keep one row each.
    """
    labels = F.array(*[F.lit(label) for label in [*PHRASES.values(), *NOTICES.values()]])
    span = F.struct(
        F.get(labels, F.col("template").cast("int")).alias("label"), (F.col("template") < len(PHRASES)).alias("base"), "first", "last", "share"
    )
    spans = notice_spans(docs, key).groupBy("__a", "__b").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    counts = word_pairs(docs, False, key).withColumnRenamed("found", "n_words")
    return counts.join(spans, ["__a", "__b"], "left").select(key, "n_words", F.coalesce("spans", F.array()).alias("spans"))
