"""Prepare a training corpus: clean, deduplicate, mix and pack the table of documents.

Each stage takes (spark, docs, base folder) and returns the documents that go on, with the same columns; the last returns the
pieces of the packed sequences. Stages are written as Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import exact_copies, mixing, packing, similar_texts, toxicity
from tidewater.session import materialize
from tidewater.sources.tables import read_table

TOXIC = 0.3  # score from which a document is dropped


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose toxicity stays below TOXIC, with all their columns; null and empty texts stay."""
    field = toxicity.train_from(docs, read_table(spark, base, "labels"))
    # Inside a struct no column of the documents can clash with those of the scores.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col("text").alias("text"))
    return toxicity.tag_toxic(whole, field).filter(F.col("score") < TOXIC).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group linked by similar five-word shingles."""
    return similar_texts.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixing.mix(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of documents in sequences of at most 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), f"corpus-{name.replace(' ', '-')}")
    return docs
