"""Conversations as token sequences with a loss mask.

Each role and text is encoded by itself, and reserved ids, which no text can produce, are put between
them: START role BODY text END for every turn.  The same sequence can be written as a string, so control
strings inside a text are escaped, reversibly, by one more backslash after their first character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bpe import encoding

CONTROLS = ["<|turn|>", "<|body|>", "<|end|>"]
CONTROL = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def format_chats(turns: DataFrame, ranks: dict[bytes, int], learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``conv_id, ids, loss``: token ids of each conversation, and a mask over the texts to learn.

    ``turns`` has a row per turn: ``conv_id, turn, role, text``.  Null roles and texts count as empty; turns
    are ordered by number (nulls first), then role and text, so ties and repeated rows have a fixed
    order.  Rows with a null ``conv_id`` form one conversation.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)
    first = len(ranks)  # the ids of CONTROLS follow the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        for batch in batches:
            role = [r or "" for r in batch.column("role").to_pylist()]
            heads = [encoder.encode_ordinary(escape(r)) for r in role]
            bodies = [encoder.encode_ordinary(escape(t or "")) for t in batch.column("text").to_pylist()]
            ints = pa.list_(pa.int32())
            new = [pa.array(role), pa.array(heads, ints), pa.array(bodies, ints), pa.array([r in learn for r in role])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "turn", "text")), *new], names=["conv_id", "turn", "text", "role", "head", "body", "loss"]
            )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, masks = [], []
            for turns in batch.column("turns").to_pylist():
                parts = [p for t in turns for p in ([first], t["head"], [first + 1], t["body"], [first + 2])]
                ends = np.cumsum([len(p) for p in parts])
                change = np.zeros(ends[-1] + 1, np.int8)
                for i, turn in enumerate(turns):
                    if turn["loss"]:  # the text is the fourth part of its turn
                        change[ends[5 * i + 2]] += 1
                        change[ends[5 * i + 3]] -= 1
                ids.append([i for p in parts for i in p])
                masks.append(np.cumsum(change[:-1], dtype=np.int8) > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                names=["conv_id", "ids", "loss"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    encoded = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").mapInArrow(
        encode, f"conv_id {kind}, turn long, text string, role string, head array<int>, body array<int>, loss boolean"
    )
    grouped = encoded.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "head", "body", "loss"))).alias("turns")
    )
    return grouped.mapInArrow(assemble, f"conv_id {kind}, ids array<int>, loss array<boolean>")


def read_chats(chats: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``conv_id, formatted, turns, learned`` from token ids and loss masks alone.

    ``formatted`` is the whole sequence as a string, ``turns`` its unescaped roles and texts, and
    ``learned`` the unescaped texts under the mask.
    """
    first = len(ranks)
    shared = chats.sparkSession.sparkContext.broadcast([t for t, _ in sorted(ranks.items(), key=lambda x: x[1])])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value + [c.encode() for c in CONTROLS]
        for batch in batches:
            formatted, turns, learned = [], [], []
            for ids, loss in zip(batch.column("ids").to_pylist(), batch.column("loss").to_pylist()):
                text = lambda low, high: unescape(b"".join(map(table.__getitem__, ids[low:high])).decode())
                formatted.append(b"".join(map(table.__getitem__, ids)).decode())
                marks = [i for i, token in enumerate(ids) if token >= first]
                turns.append([
                    {"role": text(a + 1, b), "text": text(b + 1, c)} for a, b, c in zip(marks[::3], marks[1::3], marks[2::3])
                ])
                edges = np.flatnonzero(np.diff(np.array([False, *loss, False], np.int8)))
                learned.append([text(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
            spans = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(formatted), pa.array(turns, spans), pa.array(learned, pa.list_(pa.string()))],
                names=["conv_id", "formatted", "turns", "learned"],
            )

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "ids", "loss").mapInArrow(
        read, f"conv_id {kind}, formatted string, turns array<struct<role: string, text: string>>, learned array<string>"
    )
