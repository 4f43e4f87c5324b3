"""Removal of long passages that occur more than once anywhere in a corpus.

A window is ``length`` consecutive words of one document.  Every window gets an anchor: the least hash
among its runs of ANCHOR_WORDS words.  Equal windows have equal anchors, so only windows whose anchor
occurs in several places can repeat, and only those are compared.  Neighbouring windows with one anchor
form a segment; equal segments are counted first, so a passage that a million documents share is
one row by the time its windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from fleetlens.llm.tables import written
from fleetlens.llm.words import NOT_SPACE, mixed, pieces, powers, runs, slices, texts_of

ANCHOR_WORDS = 8
#: The tables of repeated anchors and of texts with repeats have 2**FILTER_BITS bits (16 MB) at any corpus
#: size.  When they fill up, more windows are compared and more texts joined; the result stays the same.
FILTER_BITS = 27
NONE = np.uint64(2**64 - 1)


def text_keys(a: str, b: str) -> list[Column]:
    """Two hashes that stand for a text, so equal texts share their findings."""
    return [F.xxhash64("text").alias(a), F.xxhash64(F.lit("text"), F.col("text")).alias(b)]


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` consecutive values."""
    size, out = 1, values
    while 2 * size <= width:
        out, size = best(out[:-size], out[size:]), 2 * size
    rest = width - size
    return best(out[:-rest], out[rest:]) if rest else out


class Windows:
    """The windows of the texts of a column, with their anchors."""

    def __init__(self, column: pa.Array, length: int, anchor_words: int = ANCHOR_WORDS):
        self.words = pieces(texts_of(column), NOT_SPACE)
        self.start, self.hash = self.words.runs(length)
        width, count = length - anchor_words + 1, len(self.words)
        self.grams = np.full(count, NONE)
        first, hashes = runs(self.words.hash, self.words.row, anchor_words)
        self.grams[first] = hashes
        least = sliding(self.grams, width, np.minimum) if len(self.start) else self.grams[:0]
        self.anchor = least[self.start]
        self.width = width

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Each anchor and the number of places that serve as one."""
        if not len(self.start):
            return self.anchor, np.zeros(0, np.int64)
        reach = np.zeros(len(self.words) + self.width - 1, np.uint64)
        reach[self.start + self.width - 1] = self.anchor
        serves = sliding(reach, self.width, np.maximum) == self.grams
        return np.unique(self.grams[serves], return_counts=True)


def word_of(key: str) -> Column:
    """Which word of a table of 2**FILTER_BITS bits has the bit of a hash."""
    return F.expr(f"shiftright({key} & {(1 << FILTER_BITS) - 1}, 6)")


def bits_of(hashes: DataFrame, key: str) -> DataFrame:
    """``word, bits``: the words of that table with a bit set, at most 2**(FILTER_BITS - 6) rows."""
    return hashes.groupBy(word_of(key).alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({key} & 63 as int)))").alias("bits")
    )


def bit_table(hashes: DataFrame, key: str) -> np.ndarray:
    """That table as an array."""
    table, found = np.zeros(1 << (FILTER_BITS - 6), np.uint64), bits_of(hashes, key).toArrow()
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def may_be_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes whose bit is set."""
    bit = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return np.flatnonzero(table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))


def repeated_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Bits set for the anchors that occur in more than one place of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            anchor, count = Windows(batch.column("text"), length).anchors()
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(count)], names=["anchor", "places"])

    places = texts.select("text").mapInArrow(run, "anchor long, places long")
    return bit_table(places.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1"), "anchor")


def candidate_segments(texts: DataFrame, length: int, anchors: Broadcast) -> DataFrame:
    """Runs of neighbouring windows with one repeated anchor: where each is, and its window hashes."""
    names = ["text_a", "text_b", "start", "anchor", "segment", "windows"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = anchors.value
        for batch in slices(batches):
            found = Windows(batch.column("text"), length)
            hit = may_be_in(table, found.anchor)
            if not len(hit):
                continue
            start, anchor = found.start[hit], found.anchor[hit]
            row = found.words.row[start]
            new = (np.diff(start) != 1) | (np.diff(anchor) != 0) | (np.diff(row) != 0)
            low = np.concatenate([[0], np.flatnonzero(new) + 1])
            cuts = np.append(low, len(hit))
            power, inverse = powers(len(hit))
            scattered = np.add.reduceat(found.hash[hit] * power[: len(hit)], low) * inverse[low]
            segment = mixed(scattered + np.diff(cuts).astype(np.uint64))
            before = np.searchsorted(found.words.row, row[low])
            own = pa.array(row[low])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("text_a").take(own), batch.column("text_b").take(own), pa.array(start[low] - before),
                    pa.array(anchor[low].view(np.int64)), pa.array(segment.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found.hash[hit].view(np.int64))),
                ],
                names=names,
            )

    schema = "text_a long, text_b long, start long, anchor long, segment long, windows array<long>"
    return texts.select("text", *text_keys("text_a", "text_b")).mapInArrow(run, schema)


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``text_a, text_b, starts``: for each different text, the first words of its repeated windows."""
    anchors = texts.sparkSession.sparkContext.broadcast(repeated_anchors(texts, length))
    places = candidate_segments(texts, length, anchors)
    segment = ["anchor", "segment"]
    single = places.groupBy(*segment).agg(F.count("*").alias("copies"), F.first("windows").alias("windows"))
    each = single.select(*segment, "copies", F.posexplode("windows").alias("at", "window"))
    repeated = each.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    # All windows of a segment with copies repeat; only those of single segments have to be looked up.
    copied = single.where("copies > 1").select(*segment, F.sequence(F.lit(0), F.size("windows") - 1).alias("ats"))
    alone = each.where("copies = 1").select(*segment, "at", "window").join(repeated, ["anchor", "window"])
    marks = copied.union(alone.groupBy(*segment).agg(F.collect_list("at").alias("ats")))
    return (
        places.select("text_a", "text_b", "start", *segment).distinct()
        .join(marks, segment)
        .select("text_a", "text_b", F.transform("ats", lambda at: F.col("start") + at).alias("starts"))
        .groupBy("text_a", "text_b")
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )


def remove_repeats(docs: DataFrame, length: int = 35, keep_spacing: bool = True) -> DataFrame:
    """``docs`` without the words of windows that also start anywhere else, in any document.

    All occurrences go, judged on the input.  Returns the columns of ``docs`` with the shortened
    ``text``, and ``n_words`` and ``n_removed``.  With ``keep_spacing`` the kept words keep the white
    space after them, else one space joins them.  A null text has no words and stays null; repeated rows
    repeat each other's windows; texts of fewer than ``length`` words lose nothing.
    """
    docs = docs.drop("n_words", "n_removed")
    result = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    arrow = to_arrow_schema(result)
    spans = written(repeated_windows(docs, length).toDF("__a", "__b", "__starts"), "repeats")
    # Only texts that may have repeats are shuffled to meet them.
    bits = F.broadcast(bits_of(spans, "__a").toDF("__word", "__bits"))
    keyed = docs.select("*", *text_keys("__a", "__b")).join(bits, word_of("__a") == F.col("__word"), "left")
    found = F.expr("coalesce(shiftright(__bits, cast(__a & 63 as int)) & 1, 0) = 1")
    shared = keyed.where(found).join(spans, ["__a", "__b"], "left").select(*docs.columns, "__starts")
    joined = shared.union(keyed.where(~found).select(*docs.columns, F.lit(None).cast("array<int>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column, starts = batch.column("text"), batch.column("__starts")
            words = pieces(texts_of(column), NOT_SPACE)
            bounds = np.searchsorted(words.row, np.arange(len(column) + 1))
            counts = np.array([len(x) if x.is_valid else 0 for x in starts])
            first = starts.flatten().to_numpy(zero_copy_only=False) + np.repeat(bounds[:-1], counts)
            change = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + length, minlength=len(words) + 1)
            removed = np.cumsum(change[: len(words)]) > 0
            n_removed = np.bincount(words.row[removed], minlength=len(column))
            texts = column.to_pylist()
            offset = texts_of(column).offsets
            for i, text in enumerate(texts):
                if text is None or keep_spacing and not n_removed[i]:
                    continue
                low, high = bounds[i], bounds[i + 1]
                kept, raw = ~removed[low:high], text.encode()
                if keep_spacing:
                    begins = words.start[low:high] - offset[i]
                    ends = np.append(begins[1:], len(raw))
                    lead = raw[: begins[0]]
                    texts[i] = (lead + b"".join(raw[a:b] for a, b in zip(begins[kept].tolist(), ends[kept].tolist()))).decode()
                else:
                    texts[i] = b" ".join(compress(raw.split(), kept.tolist())).decode()
            arrays = {"text": texts, "n_words": np.diff(bounds), "n_removed": n_removed}
            yield pa.RecordBatch.from_arrays(
                [pa.array(arrays[f.name], f.type) if f.name in arrays else batch.column(f.name).cast(f.type) for f in arrow], schema=arrow
            )

    return joined.mapInArrow(run, result)
