"""Drawing the documents that are most like a target collection, by importance weights on hashed n-grams.

After Xie et al., "Data Selection for Language Models via Importance
Resampling" (NeurIPS 2023). N-grams fall into buckets; a bucket gains weight
where it is more frequent in the target than in the documents. A document's
weight is the sum over its n-grams, and Gumbel noise from its id turns the
highest scores into a draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkin_analytics.llm.batches import text_slices
from checkin_analytics.llm.gram_table import GramTable
from checkin_analytics.runtime import cut_lineage
from checkin_analytics.sources.reports import number_rows

LONGEST = 1
BUCKETS = 10_000
SCALE = 1000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; each task sends one row a bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                table = GramTable(part.column("text"), longest, buckets)
                np.add.at(total, table.bucket, table.count)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    summed = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in summed.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to its share in the source, one added to every count, in 1/SCALE."""
    of_source, of_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratios = [((t + 1) * of_source) / ((s + 1) * of_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def weighed(documents: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                table = GramTable(part.column("text"), longest, len(gains))
                weight = np.zeros(part.num_rows, np.int64)
                np.add.at(weight, table.text, gains[table.bucket][table.slot])
                features = np.bincount(table.text, minlength=part.num_rows)
                columns = [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in (table.words, features, weight))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = LONGEST, seed: int = SEED
) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank; rank is null for documents that are not drawn.

    Drawn is ``percent`` of the documents with at least ``least_words`` words,
    highest scores first, ties by the smaller doc_id. A null or empty text has no
    features and weight 0. Repeated rows are scored and ranked each; rows without
    a doc_id have no score and are never drawn. An empty table gives no rows, and
    with an empty target only the frequency in the documents counts. Other
    columns do not matter.
    """
    gains = bucket_gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-SCALE * F.log(-F.log(uniform)))
    scored = cut_lineage(weighed(documents, gains, longest).withColumn("score", F.col("weight") + noise))
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.where(able).count() * percent // 100
    ranked = number_rows(scored.where(able), [F.desc("score"), F.asc("doc_id")]).withColumn("rank", F.when(F.col("line_no") <= drawn, F.col("line_no")))
    rest = scored.where(~F.coalesce(able, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(rest.select(columns))
