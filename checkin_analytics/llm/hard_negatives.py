"""Hard negatives for contrastive training, by vertical scans of vector columns.

After de Vries et al., "Efficient k-NN search on vertically decomposed data"
(SIGMOD 2002). A task holds a block of vectors column by column. Each anchor
reads the columns in the order of its own largest components; what the columns
still unread can add at least and at most bounds every score, and rows that can
no longer be among the answers leave the candidate bitmap. Rows that stay to the
end have exact scores. Vectors are compared as whole numbers, floor(SCALE * x).

The first scan finds each anchor's positives, the best rows of its own label.
The second finds, for each positive, the best rows of other labels whose scores
lie in a window below the positive's.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkin_analytics.llm.labelled_vectors import labelled_vectors, matrix
from checkin_analytics.runtime import cut_lineage

SCALE = 256
BLOCK = 16_384
ANCHORS = 4096
STEP = 8  # columns read between two looks at the bounds


def scan(columns: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows, and their scores, that hold the k best scores, ties included, of every window from low to high.

    ``columns`` has a row for each component; ``allowed`` is the bitmap of rows that may answer.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    most = np.maximum(anchor * columns.min(axis=1), anchor * columns.max(axis=1))[order]
    least = np.minimum(anchor * columns.min(axis=1), anchor * columns.max(axis=1))[order]
    alive = np.flatnonzero(allowed)
    score = np.zeros(len(alive))
    for done in range(0, len(order), STEP):
        read = order[done : done + STEP]
        score += anchor[read] @ columns[np.ix_(read, alive)]
        above, below = score + most[done + STEP :].sum(), score + least[done + STEP :].sum()
        stays = np.zeros(len(alive), bool)
        for a, b in zip(low, high):
            possible = (above >= a) & (below <= b)
            certain = below[(below >= a) & (above <= b)]
            if len(certain) >= k:
                possible &= above >= np.partition(certain, len(certain) - k)[len(certain) - k]
            stays |= possible
        alive, score = alive[stays], score[stays]
    return alive, score.astype(np.int64)


def _meet(vectors: DataFrame, asked: DataFrame, answer: Callable, schema: str) -> DataFrame:
    """Every block of vectors meets every block of anchors of the same size once, in a task of its own."""
    blocks = max(1, -(-vectors.count() // BLOCK))
    anchor_blocks = max(1, -(-asked.count() // ANCHORS))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["size", "of", "by", "id", "label", "data", "low", "high"]
    none = F.lit(None).cast("array<long>")
    data = vectors.withColumns({"of": place(blocks), "by": every(anchor_blocks), "low": none, "high": none}).select(columns)
    anchors = asked.withColumns({"of": every(blocks), "by": place(anchor_blocks)}).select(columns)
    names = [part.split()[0] for part in schema.split(", ")]

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table.column("low").is_valid().to_numpy()
        rows, anchors = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
        found = []
        if len(rows) and len(anchors):
            columns = np.ascontiguousarray(matrix(rows.column("data"), "<f8").T)
            ids, labels = rows.column("id").to_numpy(), np.array(rows.column("label").to_pylist(), object)
            for at, vector in enumerate(matrix(anchors.column("data"), "<f8")):
                if np.abs(vector) @ np.abs(columns).max(axis=1) >= 2**53:
                    raise ValueError("vectors are too large for exact scores")
                one = {c: anchors.column(c)[at].as_py() for c in ("id", "label", "low", "high")}
                found += answer(columns, ids, labels, vector, one)
        return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(names)})

    return data.unionByName(anchors).groupBy("size", "of", "by").applyInArrow(run, schema)


def hard_negatives(
    table: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``anchors`` is a condition on the column id. An anchor's positives are the
    best other rows of its label. For each, the best rows of other labels are
    returned whose score is between ``low_percent`` and ``high_percent`` of the
    positive's; a positive without such rows gives none, as do all with a negative
    score. Ties go to the smaller id. Rows whose id, label or vector is null or
    whose vector is empty or holds null or non-finite numbers take no part; rows
    that share an id count as one. Vectors of different lengths are not compared.
    An empty table gives no rows; other columns do not matter.
    """
    whole = lambda vector: np.floor(SCALE * vector).astype("<f8") if np.isfinite(vector).all() else None
    vectors = cut_lineage(labelled_vectors(table, whole, id_column, vector_column, label_column))
    asked = vectors.where(anchors)
    widest = np.iinfo(np.int64)

    def own_label(columns, ids, labels, vector, one):
        rows, scores = scan(columns, (labels == one["label"]) & (ids != one["id"]), vector, np.array([widest.min]), np.array([widest.max]), positives)
        best = np.lexsort((ids[rows], -scores))[:positives]
        return [(one["id"], int(ids[rows[i]]), int(scores[i])) for i in best]

    def other_labels(columns, ids, labels, vector, one):
        windows = sorted(set(zip(one["low"], one["high"])))
        low, high = np.array(windows).T
        rows, scores = scan(columns, labels != one["label"], vector, low, high, negatives)
        order = np.lexsort((ids[rows], -scores))
        rows, scores = rows[order], scores[order]
        found = []
        for a, b in windows:
            best = np.flatnonzero((scores >= a) & (scores <= b))[:negatives]
            found += [(one["id"], a, b, int(ids[rows[i]]), int(scores[i])) for i in best]
        return found

    anyone = asked.withColumns({"low": F.array(F.lit(0).cast("long")), "high": F.array(F.lit(0).cast("long"))})
    near = _meet(vectors, anyone, own_label, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    # The lowest and highest whole score in the window.
    limit = lambda percent, rounded: rounded(F.col("positive_score") * percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    near = cut_lineage(
        near.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= positives)
        .select("anchor_id", "positive_id", "positive_score", limit(low_percent, F.ceil).alias("low"), limit(high_percent, F.floor).alias("high"))
    )
    windows = near.where("low <= high").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("low", "high")).alias("w"))
    asked = asked.join(windows, "id").select("id", "label", "size", "data", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    far = _meet(vectors, asked, other_labels, "anchor_id long, low long, high long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        near.join(far, ["anchor_id", "low", "high"])
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
