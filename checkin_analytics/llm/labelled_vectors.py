"""Embeddings with a label, as numbers that tasks can compare."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_vectors(
    table: DataFrame, prepare: Callable[[np.ndarray], np.ndarray | None], id_column: str, vector_column: str, label_column: str
) -> DataFrame:
    """id, label, size and data (numbers as bytes) of every labelled vector without nulls.

    ``prepare`` gets one vector of float64 numbers and returns the array to keep, or
    None to leave the vector out. Rows that share an id count as one vector, the
    smallest of them. Rows without an id or a label are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, data = [], [], []
            for i, vector in enumerate(batch.column("vector")):
                values = vector.values
                if values is None or len(values) == 0 or values.null_count:
                    continue
                made = prepare(values.to_numpy(zero_copy_only=False).astype(np.float64))
                if made is not None:
                    rows.append(i)
                    sizes.append(len(values))
                    data.append(made.tobytes())
            chosen = batch.select(["id", "label"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(sizes, pa.int32()), pa.array(data, pa.binary())], ["id", "label", "size", "data"])

    source = table.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).alias("vector")
    )
    made = source.where("id IS NOT NULL AND label IS NOT NULL").mapInArrow(run, "id long, label string, size int, data binary")
    one = made.groupBy("id").agg(F.min(F.struct("label", "size", "data")).alias("one"))
    return one.select("id", "one.*")


def matrix(column: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    """The numbers of equally long binary values, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
