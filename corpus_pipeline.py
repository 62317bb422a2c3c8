"""Prepares a corpus for training: filter, remove copies, mix the sources, and tokenise.

Each stage takes (spark, docs, folder) and returns the next one's documents with the columns
doc_id, text, lang, source and n_chars; the last returns token ids.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from metropanel.llm import bpe, exact, mixing, near, quality
from metropanel.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.without_rejected(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of texts that share 80 % of their word shingles."""
    return near.without_near_copies(docs, percent=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source as many words as its weight asks for."""
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each text into token ids, with the byte at which each token ends."""
    return bpe.encode(docs, bpe.default_ranks())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, and return the last one's table.

    Each stage's result is written to a new folder in the shared work folder and read again.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{work_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
