"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents
that its predecessor kept and the folder of the tables, and returns a
DataFrame; all but the last return documents with all their columns. ``run``
writes each step's result below the session's shared checkpoint folder and
reads it back as the next one's input, so a lost executor never costs more
than the step it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctlens.llm import fertility, language_id, packing, simhash
from acctlens.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and badly tokenised documents."""
    return fertility.keep_good_texts(docs)


def language_identification(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose words cannot be told to be of any language."""
    return language_id.keep_identified(docs, language_id.learn(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 4096."""
    return packing.pack(docs, size=4096, end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_identification),
    ("near-duplicate removal", near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
