"""Line-first quality rules: drop failing lines, then documents that lose too much of their text.

A line fails when punctuation marks crowd its words, when it is a row of navigation entries, or when
it is a short boilerplate notice.  A document is rejected when it is short or repeats itself, or when
its failing lines hold more than ``max_lost`` of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from fleetlens.llm.words import NOT_NEWLINE, NOT_SPACE, Texts, again, byte_class, mixed, pieces, slices, texts_of, with_columns

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Marks that shout; those of program text, such as = and brackets, say nothing about a line.
MARKS = np.isin(np.arange(256), list(b"!#*$%"))
#: A line is crowded with this many marks, if it has this many words and no more words than marks.
CROWD_MARKS, CROWD_WORDS = 4, 3
SEPARATORS = np.isin(np.arange(256), list(b"|"))
LETTERS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

#: Notices that sites put around an article; they fail a line of at most BOILERPLATE_WORDS words if they
#: make up more than half of it.
BOILERPLATE = re.compile(
    rb"(?<![\w\x80-\xff])(?:all rights reserved|accept (?:all )?cookies|(?:(?:this|our) (?:web)?site )?uses cookies"
    rb"|(?:(?:read|see) )?(?:our )?(?:cookie policy|privacy policy|terms of (?:use|service))"
    rb"|(?:please )?enable javascript|subscribe to our(?: newsletter)?|sign up for our(?: newsletter)?|skip to (?:main )?content"
    rb"|share (?:this (?:article|page|post|story)(?: on)?|this on|this|on)|back to top|click here to|read more|lorem ipsum)(?![\w\x80-\xff])",
    re.IGNORECASE,
)
BOILERPLATE_WORDS = 12

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULTS = StructType(
    [StructField(name, LongType()) for name in MEASURES]
    + [StructField("base_failed", BooleanType()), StructField("n_lost_words", LongType()), StructField("kept", BooleanType()), StructField("clean_text", StringType())]
)


def line_failures(texts: Texts, lines, words_in, marks_in, separators_in, letters_in) -> np.ndarray:
    """Flags for the lines that break a rule; a line without any word never fails."""
    crowded = (marks_in >= CROWD_MARKS) & (words_in >= CROWD_WORDS) & (marks_in >= words_in)
    navigation = separators_in * 4 >= words_in
    wordless = letters_in == 0
    failed = (words_in > 0) & (crowded | wordless) | (separators_in >= 2) & navigation
    data = texts.data
    for i in np.flatnonzero((words_in > 0) & (words_in <= BOILERPLATE_WORDS) & ~failed):
        notices = BOILERPLATE.findall(data[lines.start[i] : lines.end[i]].tobytes())
        failed[i] = 2 * sum(len(notice.split()) for notice in notices) > words_in[i]
    return failed


def measure(column: pa.Array, min_words: int, max_lost: float) -> dict[str, object]:
    """All rule figures, the verdict and the cleaned text of each text of a column."""
    texts = texts_of(column)
    size, data = len(texts), texts.data
    words = pieces(texts, NOT_SPACE)
    n_words = np.bincount(words.row, minlength=size)

    first, keys = words.runs(3)
    repeated, _ = again(keys ^ mixed(words.row[first].astype(np.uint64) + np.uint64(1)))
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[first[repeated] + step] = True
    n_repeat = np.bincount(words.row[covered], minlength=size)

    lines = pieces(texts, NOT_NEWLINE)

    def within(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[lines.end] - total[lines.start]

    starts = np.zeros(len(data), bool)
    starts[words.start] = True
    words_in = within(starts)
    _, earlier = again(lines.hash ^ mixed(lines.row.astype(np.uint64) + np.uint64(1)))
    n_dup_lines = np.bincount(lines.row[earlier & (words_in > 0)], minlength=size)

    failed = line_failures(texts, lines, words_in, within(MARKS[data]), within(SEPARATORS[data]), within(LETTERS[data]))
    lost = np.bincount(lines.row[failed], weights=words_in[failed], minlength=size).astype(np.int64)
    base_failed = (n_words < min_words) | (100 * n_repeat > 50 * n_words)

    clean = column.to_pylist()
    for i in np.unique(lines.row[failed]):
        own = np.arange(*np.searchsorted(lines.row, [i, i + 1]))
        own = own[failed[own]]
        at, kept = texts.offsets[i], []
        for start, end in zip(lines.start[own].tolist(), lines.end[own].tolist()):
            kept.append(data[at:start].tobytes())
            at = min(end + 1, texts.offsets[i + 1])  # the line's own line feed goes with it
        kept.append(data[at : texts.offsets[i + 1]].tobytes())
        clean[i] = b"".join(kept).decode()

    return {
        "n_words": n_words,
        "word_chars": texts.count(NOT_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.count(SYMBOLS[data]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "n_lost_words": lost,
        "kept": ~base_failed & (lost <= max_lost * n_words),
        "clean_text": clean,
    }


def apply_line_rules(docs: DataFrame, min_words: int = 50, max_lost: float = 0.3) -> DataFrame:
    """Score and clean every document of ``docs`` (any columns, with a string ``text``).

    Returns all columns of ``docs`` (but those named like a result) plus the result columns.  A
    null text counts as one without words: it is rejected and its cleaned text stays null.  Every row
    is judged alone, so repeated rows get equal results; an empty table gives an empty result.
    """
    docs = docs.drop(*RESULTS.names)
    schema = StructType(docs.schema.fields + RESULTS.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield with_columns(batch, arrow, **measure(batch.column("text"), min_words, max_lost))

    return docs.mapInArrow(run, schema)
