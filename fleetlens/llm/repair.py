"""Repair of conversations with blank, repeated, cut-off, misattributed or missing turns.

A sound conversation has an optional system turn and then user and assistant turns in alternation, ending with
the assistant.  The cheapest edits that make one sound are searched depth first.  Long conversations are
cut into pieces: each piece is searched by itself for every role that may stand before it and after it,
and the pieces are then chained, so no task holds the texts of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from fleetlens.llm.tables import written

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: The initial of the role that must follow each role; nothing stands before the first turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Edits that end a conversation after each role, and their cost.
ENDINGS = {"": ("", 0), "a": ("", 0), "u": ("I", INSERT), "s": ("II", 2 * INSERT)}
WHITE = " \t\n\x0b\x0c\r"
PIECE_BITS = 6  # up to 64 turns in a piece
NEVER = 10**9


def moves(last: str, turn: dict) -> list[tuple[str, int, str]]:
    """What can become of a turn after role ``last``: edits, cost, and the role then last.

    In ASCII order of the edits.  An insertion is tried only before a turn that stays; elsewhere it
    would cost the same and sort later.
    """
    found = [("D", DELETE, last)]
    if turn["fault"] not in ("blank", "duplicate"):
        own, cost, due = turn["initial"], CUT_OFF if turn["fault"] == "truncated" else 0, NEXT[last]
        if own == NEXT[due]:
            found.append(("IK", INSERT + cost, own))
        found.append(("IR", INSERT + REROLE + cost, NEXT[due]))
        if own == due or (own == "s" and not last):
            found.append(("K", cost, own))
        found.append(("R", REROLE + cost, due))
    return found


def lower_bounds(turns: list[dict], leave: str) -> list[dict[str, int]]:
    """For each turn and role before it, the least cost of the rest if the last role is to be ``leave``."""
    bounds = [{role: 0 if role == leave else NEVER for role in NEXT}]
    for turn in reversed(turns):
        bounds.append({role: min(cost + bounds[-1][then] for _, cost, then in moves(role, turn)) for role in NEXT})
    return bounds[::-1]


def cheapest(turns: list[dict], enter: str, bounds: list[dict[str, int]]) -> tuple[int, str]:
    """Cost and edits of the best repair after role ``enter``; ties go to the ASCII-least edits.

    Branch and bound with an explicit stack: a prefix is dropped when its cost and the bound of the rest
    exceed the best repair found, or when a better prefix has led to the same turn and role.
    """
    best, seen, stack = (NEVER, ""), {}, [(0, enter, 0, "")]
    while stack:
        at, last, cost, edits = stack.pop()
        if (cost + bounds[at][last], edits) >= best or (cost, edits) >= seen.get((at, last), (NEVER, "")):
            continue
        seen[at, last] = (cost, edits)
        if at == len(turns):
            best = (cost, edits)
        else:
            stack += [(at + 1, then, cost + more, edits + edit) for edit, more, then in reversed(moves(last, turns[at]))]
    return best


def options(turns: list[dict]) -> list[dict]:
    """The best repair of a piece for each role before it and last role in it."""
    found = []
    for leave in NEXT:
        bounds = lower_bounds(turns, leave)
        for enter in NEXT:
            if bounds[0][enter] < NEVER:
                cost, edits = cheapest(turns, enter, bounds)
                found.append({"enter": enter, "leave": leave, "cost": cost, "edits": edits})
    return found


def outcome(turns: list[dict], enter: str, edits: str) -> list[dict]:
    """The turns that ``edits`` leave: the place of a kept text, and a new role if there is one."""
    left, rest, last = [], iter(turns), enter
    for edit in edits:
        turn = {"place": None} if edit == "I" else next(rest)
        if edit in "IR":
            last = NEXT[last]
            left.append({"place": turn["place"], "role": ROLES[last]})
        elif edit == "K":
            last = turn["initial"]
            left.append({"place": turn["place"], "role": None})
    return left


def chained(pieces: Iterator[dict]) -> Iterator[dict]:
    """One row for each piece with its part of the conversation's best repair, from pieces in order."""
    own: list[dict] = []
    ways: dict[str, tuple] = {}

    def finished() -> Iterator[dict]:
        cost, edits, last, path = min((c + ENDINGS[r][1], e + ENDINGS[r][0], r, p) for r, (c, e, p) in ways.items())
        parts = []
        while path:
            path, part = path
            parts.append(part)
        for i, (piece, part) in enumerate(zip(own, reversed(parts))):
            ending, more = ENDINGS[last] if i == len(own) - 1 else ("", 0)
            audit = part["edits"] + ending
            yield piece | {"cost": part["cost"] + more, "audit": audit, "left": outcome(piece["turns"], part["enter"], audit)}

    previous = {"turn": None, "initial": None}
    for piece in pieces:
        if own and own[-1]["conv_id"] != piece["conv_id"]:
            yield from finished()
            own, previous = [], {"turn": None, "initial": None}
        if not own:
            ways = {"": (0, "", ())}
        counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        for turn in piece["turns"]:
            if turn["fault"]:
                counts[turn["fault"]] += 1
            if previous["initial"] is not None:
                counts["illegal"] += previous["initial"] + turn["initial"] not in ("su", "ua", "au")
            if previous["turn"] is not None and turn["turn"] > previous["turn"]:
                counts["gaps"] += turn["turn"] - previous["turn"] - 1
            previous = turn
        own.append({"conv_id": piece["conv_id"], "piece": piece["piece"], "turns": piece["turns"], **counts})
        after: dict[str, tuple] = {}
        for way in piece["options"]:
            if way["enter"] in ways:
                cost, edits, path = ways[way["enter"]]
                new = (cost + way["cost"], edits + way["edits"], (path, way))
                if way["leave"] not in after or new[:2] < after[way["leave"]][:2]:
                    after[way["leave"]] = new
        ways = after
    if own:
        yield from finished()


def judged_turns(turns: DataFrame) -> DataFrame:
    """All turns in order (``place``), each with its first fault.

    Ties of the turn number are ordered by role and text; nulls come first.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    given = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return written(given.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "turns")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation: a report on each, and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; a null role or text counts as one space, null ids form one
    conversation, and turns are taken by number, nulls first, then by role and text.  A turn is ``blank``,
    or a ``duplicate`` of an earlier role and text, or ``truncated`` if it does not end with ``.``, ``!`` or ``?``.
    Kept turns cost nothing, a new role 3, a deletion 4, an insertion 3 and a truncated turn that stays
    3; blank and duplicate turns must go.

    The report has ``conv_id``, ``gaps`` in the turn numbers, the number of turns with each fault, ``illegal``
    neighbours by role, ``cost`` and ``audit``: the initials of Keep, Rerole, Delete and Insert in order.  The
    repaired turns have ``conv_id, piece, number, role, text``, in order of ``piece`` and ``number``.  An empty
    table gives two empty results.
    """
    ordered = judged_turns(turns)
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    judged = ordered.select("conv_id", "place", "turn", F.substring("role", 1, 1).alias("initial"), end.alias("end")).join(first, "place", "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    turn = F.struct("place", F.col("turn").cast("long").alias("turn"), "initial", fault.alias("fault"))
    pieces = judged.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    conv = turns.schema["conv_id"]
    way = "array<struct<enter: string, leave: string, cost: long, edits: string>>"
    searched = StructType([*pieces.schema.fields, StructField("options", StructType.fromDDL(f"x {way}")["x"].dataType)])
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    rest = StructType.fromDDL(f"piece long, {', '.join(f'{c} long' for c in counts)}, audit string, left array<struct<place: long, role: string>>")
    repaired = StructType([StructField("conv_id", conv.dataType), *rest.fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_pylist([r | {"options": options(r["turns"])} for r in rows], schema=to_arrow_schema(searched))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for row in chained(row for batch in batches for row in batch.to_pylist()):
            ready.append(row)
            if len(ready) == 1000:
                yield pa.RecordBatch.from_pylist(ready, schema=to_arrow_schema(repaired))
                ready = []
        yield pa.RecordBatch.from_pylist(ready, schema=to_arrow_schema(repaired))

    found = pieces.mapInArrow(search, searched).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    plans = written(found.mapInArrow(chain, repaired), "repairs")
    parts = F.array_sort(F.collect_list(F.struct("piece", "audit")))
    report = plans.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in counts], F.array_join(F.transform(parts, lambda p: p["audit"]), "").alias("audit")
    )
    left = plans.select("conv_id", "piece", F.posexplode("left").alias("number", "new")).select("conv_id", "piece", "number", "new.place", F.col("new.role").alias("new"))
    texts = left.join(ordered.select("place", "role", "text"), "place", "left")
    return report, texts.select("conv_id", "piece", "number", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
