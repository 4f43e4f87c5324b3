"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps; the last returns packed
token sequences.  ``run`` writes every stage to the shared checkpoint folder, so a lost executor or a
failed stage repeats no finished one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import packing, personal, quality, repeats, simhash
from fleetlens.llm.tables import others_aside, table, written


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` following the text where there is one."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail or lose too much."""

    def cleaned(docs: DataFrame) -> DataFrame:
        return quality.apply_line_rules(docs).where("kept").withColumn("text", F.col("clean_text"))

    return counted(others_aside(docs, cleaned))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each_group(docs, length=4, radius=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere too."""
    return counted(others_aside(docs, lambda docs: repeats.remove_repeats(docs, length=35)))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return counted(personal.redact(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), size=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
