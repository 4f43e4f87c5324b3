"""Words, lines and their hashes, found at once in all texts of an Arrow batch.

Every separator is an ASCII byte, and UTF-8 never uses ASCII bytes inside other characters, so
words can be cut on bytes.  Hashes are polynomials modulo 2**64 over random byte values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in the inclusive ``spans``."""
    flags = np.zeros(256, bool)
    for low, high in spans:
        flags[low : high + 1] = True
    return flags


NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
NOT_NEWLINE = ~byte_class((0x0A, 0x0A))


_POWERS: list[np.ndarray] = []


def powers(size: int) -> list[np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``size``, at least; one table per worker."""
    if not _POWERS or len(_POWERS[0]) < size:
        _POWERS.clear()
        for factor in (BASE, pow(BASE, -1, 2**64)):
            steps = np.full(1 << max(20, size.bit_length()), factor, np.uint64)
            steps[0] = 1
            _POWERS.append(np.multiply.accumulate(steps, out=steps))
    return _POWERS


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Texts:
    """Bytes of some texts, end to end; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Set flags in each text, for one flag per byte."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Pieces:
    """Maximal runs of the wanted bytes: the text each is in, its byte span and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.row)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each run of ``length`` pieces in one text: its first piece and its hash."""
        return runs(self.hash, self.row, length)


def runs(hashes: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    power, inverse = powers(len(hashes))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=total[1:])
    first = np.flatnonzero(row[:count] == row[length - 1 :])
    return first, mixed((total[first + length] - total[first]) * inverse[first])


def pieces(texts: Texts, wanted: np.ndarray) -> Pieces:
    """The maximal runs of ``wanted`` bytes of each text, in order."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none, none.astype(np.uint64))
    inside = wanted[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(start):
        return Pieces(start, start, start, start.astype(np.uint64))
    power, inverse = powers(len(data))
    values = np.where(wanted, VALUES, np.uint64(0))[data] * power[: len(data)]
    hashes = mixed(np.add.reduceat(values, start) * inverse[start])
    return Pieces(np.searchsorted(offsets, start, "right") - 1, start, end, hashes)


def texts_of(column: pa.Array) -> Texts:
    """The texts of a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each have about SLICE_BYTES, or its lists as many values.

    A longer text or list stays whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)


def with_columns(batch: pa.RecordBatch, schema: pa.Schema, **columns) -> pa.RecordBatch:
    """``batch`` with further columns, in the order and types of ``schema``."""
    arrays = [
        pa.array(columns[field.name], type=field.type) if field.name in columns else batch.column(field.name).cast(field.type)
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for keys that occur more than once, and for those that occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated, later
