"""Personal data in texts, found by labelers whose reliability is estimated without labelled rows.

Patterns propose spans.  Four labelers vote on each: a format check, a gazetteer, cue words before
the span and the characters around it.  Expectation maximisation over the counts of all vote
combinations estimates how reliable each labeler is, and its span probabilities train the classifier
that decides on spans the format check alone does not settle.  All work on texts is Spark SQL; only the
counts of vote combinations, whose number is fixed, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import others_aside


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes its spans, and what its labelers look for.

    ``mark`` is a cheap test that every text with such a span passes.  The spans of a ``base`` kind that
    pass the format check are always reported.
    """

    name: str
    mark: str
    pattern: str
    gazetteer: str
    cues: str
    base: bool = True


KINDS = [
    Kind(
        "email", "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu|ch|at|it)$", "mail|contact|write|from|to:",
    ),
    Kind(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"^(?!0|127\.|22[4-9]\.|2[3-5][0-9]\.)", "ip|host|server|address|login|client",
    ),
    # Whole runs of digits with at most one space or dash between them, from 15 digits on.
    Kind("card", r"[0-9](?:[ -]?[0-9]){14}", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){14,}+", r"^[3-6]", "card|visa|amex|credit|pay|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", r"^\+(1|7|2[0-9]|3[0-9]|4[0-9]|5[0-9]|6[0-9]|8[0-9]|9[0-9])", "phone|tel|call|mobile|fax|whatsapp"),
    Kind("iban", r"[A-Z]{2}[0-9]{2}", r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b", r"^(DE|FR|ES|GB|IT|NL|AT|CH|BE)", "iban|account|konto|compte|cuenta", False),
    Kind("secret", r"(?i)[0-9a-f]{32}", r"(?i)(?<![0-9a-z])[0-9a-f]{32,64}(?![0-9a-z])", r"[0-9].*[a-fA-F]|[a-fA-F].*[0-9]", "token|secret|key|password|passwd|auth", False),
]
CUE_REACH = 32
VOTERS = 4


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Whether a text of digits has a valid Luhn check digit."""

    def share(i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), lambda s, i: s + share(i))
    return total % 10 == 0


def well_formed(kind: str, match: Column) -> Column:
    number = digits(match)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return F.when(F.length(number).between(16, 19), luhn_valid(number)).otherwise(False)
    if kind == "phone":
        return F.length(number).between(8, 15)
    return F.lit(True)


def proposed(kind: Kind, text: Column) -> Column:
    """Leftmost non-overlapping matches: ``match, start, end`` in code points, end exclusive."""
    step = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"))
    none = F.expr("cast(array() as array<struct<match: string, start: int, end: int>>)")

    def add(found: Column, x: Column) -> Column:
        start = found["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(x["match"].alias("match"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.array_append(found["spans"], span).alias("spans"))

    walked = F.aggregate(step, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(kind.mark), F.filter(walked, lambda s: s["match"].isNotNull())).otherwise(none)


def voted(kind: Kind, order: int, text: Column) -> Column:
    """Proposed spans with their votes packed into ``code``; ``sure`` marks those always reported."""

    def judge(s: Column) -> Column:
        formed = well_formed(kind.name, s["match"])
        before = F.lower(F.substring(text, F.greatest(s["start"] - CUE_REACH, F.lit(0)) + 1, F.least(s["start"], F.lit(CUE_REACH))))
        after = F.substring(text, s["end"] + 1, F.lit(1))
        votes = [formed, s["match"].rlike(kind.gazetteer), before.rlike(kind.cues), ~after.rlike(r"[\w]")]
        code = reduce(lambda a, b: a + b, [v.cast("int") * (1 << i) for i, v in enumerate(votes)])
        return F.struct(
            F.lit(order).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            (code + order * (1 << VOTERS)).alias("code"), (formed & F.lit(kind.base)).alias("sure"),
        )

    spans = proposed(kind, text)
    if kind.name == "card":
        spans = F.filter(spans, lambda s: F.length(digits(s["match"])).between(15, 19))
    return F.transform(spans, judge)


def candidates(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[voted(kind, i, text) for i, kind in enumerate(KINDS)])


def span_probabilities(counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """Probability that a vote combination marks personal data, by expectation maximisation.

    Voters are taken as independent given the truth; the start trusts each vote moderately.
    """
    votes = {code: [code >> i & 1 for i in range(VOTERS)] for code in counts}
    right, wrong, share = [0.8] * VOTERS, [0.3] * VOTERS, 0.5
    found: dict[int, float] = {}
    for _ in range(rounds):
        for code, vote in votes.items():
            yes = share * math.prod(p if v else 1 - p for p, v in zip(right, vote))
            no = (1 - share) * math.prod(p if v else 1 - p for p, v in zip(wrong, vote))
            found[code] = yes / (yes + no)
        total = sum(counts.values())
        positive = sum(counts[c] * found[c] for c in counts)
        share = (positive + 1) / (total + 2)
        for i in range(VOTERS):
            hits = sum(counts[c] * found[c] for c in counts if votes[c][i])
            misses = sum(counts[c] * (1 - found[c]) for c in counts if votes[c][i])
            right[i] = (hits + 4 * 0.8) / (positive + 4)
            wrong[i] = (misses + 4 * 0.3) / (total - positive + 4)
    return found


def classifier(counts: dict[int, int], truth: dict[int, float], steps: int = 400) -> list[float]:
    """Weights of a logistic span classifier over kinds and votes, fitted to the estimated truth."""
    features = {c: [float(c >> VOTERS == k) for k in range(len(KINDS))] + [float(c >> i & 1) for i in range(VOTERS)] for c in counts}
    weights, total = [0.0] * (len(KINDS) + VOTERS), max(1, sum(counts.values()))
    for _ in range(steps):
        slope = [1e-3 * w for w in weights]
        for code, x in features.items():
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - truth[code]
            for i, v in enumerate(x):
                slope[i] += error * v * counts[code] / total
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def accepted_codes(docs: DataFrame) -> list[int]:
    """The vote combinations that the classifier, trained on all of ``docs``, takes for personal data."""
    spans = docs.select(F.explode(candidates(F.col("text"))).alias("s"))
    counts = {r["code"]: r["count"] for r in spans.groupBy("s.code").count().collect()}
    truth = {}
    for order in range(len(KINDS)):
        truth |= span_probabilities({c: n for c, n in counts.items() if c >> VOTERS == order}) if counts else {}
    weights = classifier(counts, truth)
    return sorted(
        c for c in counts
        if weights[c >> VOTERS] + sum(w for i, w in enumerate(weights[len(KINDS):]) if c >> i & 1) > 0 and truth[c] >= 0.5
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``personal``: an array of ``kind, start, end, sure`` by kind, then start.

    ``kind`` indexes KINDS; positions count code points, end exclusive.  A null or empty text has none;
    repeated rows get equal results, and an empty table an empty result.
    """
    accepted = accepted_codes(docs)
    kept = F.filter(candidates(F.col("text")), lambda s: s["sure"] | s["code"].isin(accepted or [-1]))
    return docs.withColumn("personal", F.transform(kept, lambda s: F.struct(s["kind"], s["start"], s["end"], s["sure"])))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    names = F.array(*[F.lit(f"[{kind.name.upper()}]") for kind in KINDS])
    spans = F.sort_array(F.transform("personal", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.col("text")

    def cut(done: Column, s: Column) -> Column:
        gap = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["kind"]))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], gap).otherwise(done["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(spans, start, cut, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
    redacted = F.when(F.size("personal") > 0, whole).otherwise(text)
    return others_aside(docs, lambda docs: find_personal_data(docs).withColumn("text", redacted), ("text",))
