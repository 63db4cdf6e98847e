"""Cleaning a corpus and packing it for training, as a chain of stages on Spark.

Poor documents go first, then toxic ones, then all but one of each group of
near-duplicates; the rest is packed into training sequences. Each stage gets
what the one before it kept. ``run`` writes every stage's result to the shared
checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from checkin_analytics.llm import near_duplicates, packing, quality, toxicity
from checkin_analytics.runtime import cut_lineage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier learned from the labelled ones finds good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier learned from the labelled ones doesn't find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_repeated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, with_ids=False))


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near-duplicates", drop_repeated_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
