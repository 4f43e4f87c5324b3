"""Packing of tokenised documents into sequences of a fixed size, by linear grouping and best fit.

Only how many pieces have each length decides the plan, so it is made from at most ``size`` counts:
long pieces are sorted and cut into groups of equal number, each rounded up to its longest; few-size
configurations fill sequences with the rounded lengths; real pieces then take the places, and short
pieces go by best fit into the room that is left.  Places are handed out by a piece's number within
its length, so Spark places all pieces in parallel.
"""

from __future__ import annotations

import bisect
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetlens.llm.tables import written
from fleetlens.llm.words import slices

CACHED_WORDS = 1 << 20

#: Lower-case Latin words, which neither normalising nor splitting changes.
PLAIN = re.compile(r"[a-z\u00df-\u00f6\u00f8-\u017f]+")
MARKS = string.punctuation.encode()


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The tokenizer never joins text across white space, so a text's ids are those of its words.  Plain
    words go straight to its merge model, which is much faster than a full call and gives the same.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(0xDF, 0x180)}

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        text = stem.decode().lower()
        if not PLAIN.fullmatch(text):
            found = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        elif stem != word:
            found = self[stem] + self[word[len(stem) :]]
        else:
            found = array("I", [token.id for token in self.merges.tokenize(text.translate(self.spelling))]).tobytes()
        self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """One word table per Python worker, which serves many tasks."""
    return WordIds(tokenizer_file)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """Pieces of at most ``size`` tokens of each document, numbered per task and length."""
    result = [
        StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()),
        StructField("ids", BinaryType()), StructField("task", LongType()), StructField("number", LongType()),
    ]
    docs = docs.drop(*[f.name for f in result])
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = StructType(kept + result)
    arrow = to_arrow_schema(schema)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, task = word_ids(tokenizer_file), defaultdict(int), TaskContext.get().partitionId()
        for batch in slices(batches):
            row, new = [], [[] for _ in result]
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = words.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at : at + 4 * size]
                    length = len(own) // 4
                    row.append(i)
                    for column, value in zip(new, (piece, at // 4, length, own, task, seen[length])):
                        column.append(value)
                    seen[length] += 1
            passed = [batch.column(f.name).take(pa.array(row, pa.int64())) for f in kept]
            arrays = [*passed, *new]
            yield pa.RecordBatch.from_arrays(
                [a.cast(f.type) if isinstance(a, pa.Array) else pa.array(a, f.type) for a, f in zip(arrays, arrow)], schema=arrow
            )

    return docs.mapInArrow(run, schema)


class Plan:
    """Places for pieces: ``count`` pieces of a length, from ``number`` on, go one each to the
    sequences from ``sequence`` on, at token ``offset``."""

    def __init__(self, counts: dict[int, int], size: int, groups: int, small: int):
        self.size, self.sequences = size, 0
        self.places: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self.placed: dict[int, int] = defaultdict(int)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.free: list[int] = []
        self._large({n: c for n, c in counts.items() if n > small}, groups)
        self._best_fit({n: c for n, c in counts.items() if n <= small})

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.places[length].append((self.placed[length], sequence, offset))
        self.placed[length] += count

    def _leave(self, free: int, sequence: int, count: int) -> None:
        if free:
            if not self.room[free]:
                bisect.insort(self.free, free)
            self.room[free].append((sequence, count))

    def _large(self, counts: dict[int, int], groups: int) -> None:
        total = sum(counts.values())
        members: list[list[list[int]]] = []  # per group: [length, count] runs, longest first
        share, taken = max(1, -(-total // groups)), 0
        for length in sorted(counts, reverse=True):
            left = counts[length]
            while left:
                if taken % share == 0:
                    members.append([])
                here = min(left, share - taken % share)
                members[-1].append([length, here])
                taken, left = taken + here, left - here
        rounded = [m[0][0] for m in members]
        number = [sum(c for _, c in m) for m in members]
        while any(number):
            config = self._configuration(rounded, number)
            times = min(number[g] // uses for g, uses in config.items())
            filled = [(self.sequences, times, 0)]
            self.sequences += times
            for g, uses in config.items():
                number[g] -= times * uses
                for _ in range(uses):
                    filled = self._substitute(filled, members[g])
            for sequence, count, used in filled:
                self._leave(self.size - used, sequence, count)

    def _configuration(self, rounded: list[int], number: list[int]) -> dict[int, int]:
        """The longest group left, and those others that fill the rest of a sequence best."""
        first = next(g for g, n in enumerate(number) if n)
        room = self.size - rounded[first]
        sums, layers = 1, []  # bit s of sums: some choice of places has the total s
        for g, length in enumerate(rounded):
            for _ in range(min(number[g] - (g == first), room // length)):
                layers.append((g, sums))
                sums |= (sums << length) & ((1 << (room + 1)) - 1)
        best, config = sums.bit_length() - 1, defaultdict(int, {first: 1})
        for g, before in reversed(layers):
            if not before >> best & 1:
                config[g] += 1
                best -= rounded[g]
        return config

    def _substitute(self, filled: list[tuple[int, int, int]], members: list[list[int]]) -> list[tuple[int, int, int]]:
        out = []
        for sequence, count, used in filled:
            while count:
                length, there = members[0]
                here = min(count, there)
                self._place(length, here, sequence, used)
                out.append((sequence, here, used + length))
                sequence, count = sequence + here, count - here
                members[0][1] -= here
                if not members[0][1]:
                    members.pop(0)
        return out

    def _best_fit(self, counts: dict[int, int]) -> None:
        for length in sorted(counts, reverse=True):
            left = counts[length]
            while left:
                at = bisect.bisect_left(self.free, length)
                if at == len(self.free):
                    more = -(-left // (self.size // length))
                    self._leave(self.size, self.sequences, more)
                    self.sequences += more
                    at = len(self.free) - 1
                free = self.free[at]
                sequence, count = self.room[free].pop()
                if not self.room[free]:
                    self.free.pop(at)
                here = min(count, left)
                self._place(length, here, sequence, self.size - free)
                left -= here
                self._leave(free - length, sequence, here)
                if count > here:
                    self._leave(free, sequence + here, count - here)

    def arrays(self) -> dict[int, np.ndarray]:
        return {length: np.array(places, np.int64).T for length, places in self.places.items()}


def best_plan(counts: dict[int, int], size: int) -> Plan:
    """The plan of fewest sequences over several numbers of groups and bounds of short pieces."""
    tries = [Plan(counts, size, groups, small) for small in (size // 4, size // 2) for groups in (8, 32, 128)]
    return min(tries, key=lambda plan: plan.sequences)


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens; only longer ones are cut.

    A document is its text's ids and ``end_id``; a null text counts as empty, so it gives one token.
    Returns a row per piece: the columns of ``docs`` but ``text`` (and those named like a result),
    ``piece``, ``start``, ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset``.
    An empty table gives an empty result; repeated rows are packed as often as they occur.
    """
    docs = docs.drop("sequence_id", "offset")
    pieces = written(tokenised_pieces(docs, tokenizer_file, size, end_id), "pieces")
    per_task = pieces.groupBy("length", "task").count()
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = best_plan(counts, size).arrays()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__first"))
    numbered = pieces.join(firsts, ["length", "task"]).withColumn("number", F.col("number") + F.col("__first"))
    numbered = numbered.drop("task", "__first")
    schema = StructType([f for f in numbered.schema.fields if f.name != "number"] + [StructField("sequence_id", LongType()), StructField("offset", LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(own):
                    first, to, at = places[int(length[own[0]])]
                    i = np.searchsorted(first, number[own], "right") - 1
                    sequence[own], offset[own] = to[i] + number[own] - first[i], at[i]
            arrays = [batch.column(f.name).cast(f.type) for f in list(arrow)[:-2]]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(sequence), pa.array(offset)], schema=arrow)

    return numbered.mapInArrow(run, schema)
