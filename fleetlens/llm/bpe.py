"""Byte-level BPE over a whole corpus, encoding each distinct word once.

A word here is a run of white space and the run of other characters after it; the split pattern of
byte-level vocabularies never joins text across the start of such a word.  Tasks turn texts into word
positions and word lists.  The lists are shuffled by word, encoded, and joined back to the positions.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from fleetlens.llm.tables import written_by
from fleetlens.llm.words import slices

#: The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Python counts \x1c to \x1f as white space, the vocabulary's pattern does not.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
SPACE_AFTER_SPACE = re.compile(r"\s ")
CHUNK_WORDS, CHUNK_DISTINCT = 3_000_000, 500_000
#: Texts are put together in slices of about this many words; a longer text stays whole.
SLICE_WORDS = 250_000
LEVEL = 3


def squeeze(values: np.ndarray) -> bytes:
    """Compressed numbers below 2**32, byte plane by byte plane: high bytes are mostly zero."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), LEVEL)


def expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class _Spaced(dict):
    """Numbers of the words that are a space and the key."""

    def __init__(self, words: dict[str, int]):
        super().__init__()
        self.words = words

    def __missing__(self, piece: str) -> int:
        number = self[piece] = self.words.setdefault(" " + piece, len(self.words))
        return number


class Chunk:
    """Documents of one task as positions in a common word list."""

    def __init__(self):
        self.words: dict[str, int] = {}
        self.spaced = _Spaced(self.words)
        self.keys: list[pa.Array] = []
        self.sizes: list[int] = []
        self.positions: list[np.ndarray] = []
        self.total = 0

    def add(self, keys: pa.Array, texts: list[str | None]) -> None:
        self.keys.append(keys)
        for text in texts:
            text = text or ""
            if SPACE_AFTER_SPACE.search(text):
                found = [self.words.setdefault(w, len(self.words)) for w in WORD.findall(text)]
            elif text:
                first, *rest = text.split(" ")
                found = [self.words.setdefault(first, len(self.words))] if first else []
                found += map(self.spaced.__getitem__, rest)
            else:
                found = []
            self.sizes.append(len(found))
            self.positions.append(np.array(found, np.uint32))
            self.total += len(found)

    def rows(self, number: int, parts: int) -> pa.RecordBatch:
        """One row with the documents, and one per part of the word list.

        Words are numbered by falling frequency, so that positions compress well.
        """
        words = list(self.words)
        flat = np.concatenate(self.positions) if self.total else np.zeros(0, np.uint32)
        order = np.argsort(-np.bincount(flat, minlength=len(words)), kind="stable")
        place = np.empty(len(words), np.uint32)
        place[order] = np.arange(len(words), dtype=np.uint32)
        part = np.fromiter((zlib.crc32(words[i].encode()) % parts for i in order), np.int64, len(words))
        ids = pa.concat_arrays(self.keys)
        rows = [(number, -1, self.sizes, squeeze(place[flat]), None, None)]
        for own in np.split(by := np.argsort(part, kind="stable"), np.flatnonzero(np.diff(part[by])) + 1):
            if len(own):
                mine = [words[i] for i in order[own]]
                sizes = squeeze(np.fromiter(map(len, mine), np.uint32, len(mine)))
                text = zstandard.compress("".join(mine).encode(), LEVEL)
                rows.append((number, part[own[0]], None, squeeze(np.diff(own, prepend=0)), sizes, text))
        chunk, at, counts, numbers, sizes, text = zip(*rows)
        keys = pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(rows), pa.int32()), ids)
        binary = [pa.array(c, pa.binary()) for c in (numbers, sizes, text)]
        return pa.RecordBatch.from_arrays(
            [pa.array(chunk, pa.int64()), pa.array(at, pa.int64()), keys, pa.array(counts, pa.list_(pa.int32())), *binary],
            names=["chunk", "part", "keys", "counts", "numbers", "sizes", "text"],
        )


def chunked(docs: DataFrame, key: str, parts: int) -> DataFrame:
    """Documents as word positions, and their word lists cut into ``parts`` by a hash of the word."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, chunk = TaskContext.get().partitionId() << 24, Chunk()
        for batch in slices(batches):
            chunk.add(batch.column(key), batch.column("text").to_pylist())
            if chunk.total >= CHUNK_WORDS or len(chunk.words) >= CHUNK_DISTINCT:
                yield chunk.rows(number, parts)
                number, chunk = number + 1, Chunk()
        if chunk.sizes:
            yield chunk.rows(number, parts)

    result = f"chunk long, part long, keys array<{kind}>, counts array<int>, numbers binary, sizes binary, text binary"
    return docs.select(key, "text").mapInArrow(run, result)


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id") -> DataFrame:
    """``key, ids``: the token ids of every whole text, as the vocabulary's own library gives them.

    No string counts as a special token.  A null or empty text gives an empty list; a null or repeated
    key is carried along, one row for each row of ``docs``; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(ranks)
    chunks = written_by(chunked(docs, key, parts), "word-chunks", "chunk")

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = encoding(shared.value), {}
        for batch in batches:
            counts, ids = [], []
            for sizes, text in zip(batch.column("sizes").to_pylist(), batch.column("text").to_pylist()):
                text, ends = zstandard.decompress(text).decode(), np.cumsum(expand(sizes), dtype=np.int64).tolist()
                words = [text[low:high] for low, high in zip([0, *ends], ends)]
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoder.encode_ordinary(word), "<u4").tobytes()
                found = [known[word] for word in words]
                counts.append(squeeze(np.fromiter(map(len, found), np.uint32, len(found)) // 4))
                ids.append(squeeze(np.frombuffer(b"".join(found), "<u4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("chunk"), batch.column("numbers"), pa.array(counts, pa.binary()), pa.array(ids, pa.binary())],
                names=["chunk", "numbers", "counts", "ids"],
            )

    words = (
        chunks.where("part >= 0").select("chunk", "part", "numbers", "sizes", "text").repartition("part")
        .mapInArrow(encode_words, "chunk long, numbers binary, counts binary, ids binary")
    )

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        none = [np.zeros(0, np.uint32)]
        numbers = np.concatenate(none + [np.cumsum(expand(x), dtype=np.int64) for x in words["numbers"].to_pylist()]).astype(np.int64)
        counts = np.concatenate(none + [expand(x) for x in words["counts"].to_pylist()])
        ids = np.concatenate(none + [expand(x) for x in words["ids"].to_pylist()])
        start, count = np.zeros(len(numbers), np.int32), np.zeros(len(numbers), np.int32)
        count[numbers], start[numbers] = counts, np.cumsum(counts, dtype=np.int64) - counts
        positions, keys = expand(texts["numbers"][0].as_py()), texts["keys"].combine_chunks()[0].values
        ends = np.concatenate([[0], np.cumsum(texts["counts"][0].as_py(), dtype=np.int64)])
        cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // SLICE_WORDS)) + 1).tolist(), len(keys)]
        done = []
        for low, high in zip(cuts, cuts[1:]):
            position = positions[ends[low] : ends[high]]
            size = count[position]
            total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
            source = np.repeat((start[position] - total[:-1]).astype(np.int32), size)
            source += np.arange(total[-1], dtype=np.int32)
            bounds = total[ends[low : high + 1] - ends[low]]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[source].view(np.int32)))
            done.append(pa.table({key: keys[low:high], "ids": lists}))
        return pa.concat_tables(done)

    result = StructType([docs.select(key).schema[0], StructField("ids", ArrayType(IntegerType()))])
    texts = chunks.where("part < 0").select("chunk", "keys", "counts", "numbers")
    return texts.groupBy("chunk").cogroup(words.groupBy("chunk")).applyInArrow(assemble, result)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` plus ``decoded``, the bytes its ``ids`` stand for.

    The token table, of a fixed vocabulary's size, is joined by id in every task.  Null ids and lists
    give no bytes; an unknown id fails the job.
    """
    table = pa.array([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.binary())
    columns = [c for c in encoded.columns if c != "decoded"]
    result = StructType([*encoded.select(*columns).schema.fields]).add("decoded", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            lists = batch.column("ids")
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            taken = table.take(lists.flatten()).fill_null(b"")
            if not len(taken):
                decoded = pa.array([b""] * len(lists), pa.binary())
            else:
                ends = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset :]
                bounds = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds), taken.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), decoded], names=[*columns, "decoded"])

    return encoded.select(*columns).mapInArrow(run, result)
