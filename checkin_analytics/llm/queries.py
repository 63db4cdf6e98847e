"""One query per operator: each reads the Parquet tables of a folder and applies the operator to a whole table.

Tokenizer files are taken from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkin_analytics.llm import chat_perspectives as chat
from checkin_analytics.llm import embedding_groups as groups
from checkin_analytics.llm import exact_search, graph_search, importance_sampling, near_duplicates, packing, piece_codec, pseudo_likelihood, quality, token_files, toxicity
from checkin_analytics.runtime import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 0 of 5."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, tables_dir, "labels"), _fold(5) != 0)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside fold 2 of 4."""
    documents = _table(spark, tables_dir, "documents")
    model = quality.fit_quality(documents, _table(spark, tables_dir, "labels"), _fold(4) != 2)
    return quality.score_quality(documents, model).select(
        "doc_id",
        (_fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of at most 4096 tokens."""
    documents = _table(spark, tables_dir, "documents")
    return packing.pack(packing.token_pieces(documents, _word_tokenizer(), end_id=1, with_ids=False)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, _word_tokenizer(), end_id=2)
    read = token_files.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids"))
    return token_files.with_starts(read).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=2)


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every 20th embedding with all others."""
    return exact_search.exact_top_k(_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0, k=20)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings found for every 50th embedding."""
    return graph_search.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered for each of its participants."""
    return chat.perspectives(_table(spark, tables_dir, "conversations"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the CRC of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    checked = piece_codec.checked_pieces(_table(spark, tables_dir, "documents"), model)
    return checked.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "decoded_crc32")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a masked language model of all documents."""
    documents = _table(spark, tables_dir, "documents")
    return pseudo_likelihood.score_likelihood(documents, pseudo_likelihood.fit_language_model(documents))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding, among those of its label."""
    return groups.embedding_groups(_table(spark, tables_dir, "embeddings"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn by their likeness to the benchmark texts."""
    return importance_sampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
