"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, as the table it
wrote, and returns documents with the same columns; the last returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm import language, leaks, near_copies, private, tokens
from tagtally.plans.jobs import save
from tagtally.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages."""
    return language.accepted_rows(docs, language.fit(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, those with 80% of their shingles in common."""
    return near_copies.without_copies(docs, percent=80)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which a benchmark item stands."""
    return leaks.without_leaks(docs, read_table(spark, folder, "benchmark"))


def no_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in place of the data, and count the characters again."""
    clean = private.redact(docs, private.fit(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    model = tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tokens.round_trip(docs, model).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each", one_of_each),
    ("no_benchmarks", no_benchmarks),
    ("no_private_data", no_private_data),
    ("tokenized", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name)
    return docs
