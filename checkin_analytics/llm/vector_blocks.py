"""Dealing vectors and queries out to tasks: every block of queries meets every block of vectors once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(
    table: DataFrame, id_column: str, vector_column: str, prepare: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """id, size and data (float64 numbers as bytes) of every vector that is neither null nor holds nulls.

    ``prepare`` gets one vector and returns the numbers to compare, or None to leave it out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, data = [], [], []
            for i, vector in zip(batch.column("id").to_pylist(), batch.column("vector")):
                values = vector.values
                if values is None or len(values) == 0 or values.null_count:
                    continue
                made = prepare(values.to_numpy(zero_copy_only=False).astype(np.float64))
                if made is not None:
                    ids.append(i)
                    sizes.append(len(made))
                    data.append(made.astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(data, pa.binary())], ["id", "size", "data"]
            )

    source = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    return source.where("id IS NOT NULL").mapInArrow(run, "id long, size int, data binary")


def search_blocks(
    vectors: DataFrame,
    queries: Column,
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    score_type: str,
    k: int,
    block: int,
    query_block: int,
) -> DataFrame:
    """The k best answers of each query: query_id, rank, vec_id and score.

    ``vectors`` comes from :func:`usable_vectors` and is written out; rows for
    which ``queries`` holds are the queries. ``search`` gets ids and vectors of
    one block, then ids and vectors of one query block, and returns query ids,
    vector ids and scores. Only vectors of equal size meet. Blocks are dealt by
    a hash of the row, so equal vectors don't gather in one.
    """
    counts = vectors.agg(F.count("*").alias("all"), F.count(F.when(queries, 1)).alias("asked")).first()
    blocks = max(1, -(-counts["all"] // block))
    query_blocks = max(1, -(-counts["asked"] // query_block))
    place = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["size", "of", "by", "asks", "id", "data"]
    data = vectors.withColumns({"of": place(blocks, 1), "by": every(query_blocks), "asks": F.lit(False)}).select(columns)
    asked = vectors.where(queries).withColumns({"of": every(blocks), "by": place(query_blocks, 2), "asks": F.lit(True)})

    def run(table: pa.Table) -> pa.Table:
        asks = np.asarray(table.column("asks").to_numpy(zero_copy_only=False), bool)
        ids = table.column("id").to_numpy()
        numbers = np.frombuffer(b"".join(table.column("data").to_pylist()), "<f8").reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        own, others = order[~asks[order]], order[asks[order]]
        kind = pa.int64() if score_type == "long" else pa.float64()
        if len(own) and len(others):
            found = search(ids[own], numbers[own], ids[others], numbers[others])
        else:
            found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2]).cast(kind)})

    met = data.unionByName(asked.select(columns)).groupBy("size", "of", "by")
    answers = met.applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
