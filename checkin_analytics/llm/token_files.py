"""Binary token files: whole documents in ascending doc_id order, in patched frame-of-reference blocks.

A file holds a run of documents as three coded arrays (see
:mod:`~checkin_analytics.llm.integer_blocks`): document ids, their numbers of
tokens, and all token ids end to end. Its first 16 bytes give the number of the
task that wrote it and of the file within the task, which put the files in
order; its last byte is a line feed.

Spark's text writer stores the bytes, so files are committed once each on any
storage that Spark can write, however often a task is tried again, and Spark's
binary file source reads them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from checkin_analytics.llm.batches import text_slices
from checkin_analytics.llm.integer_blocks import coded_size, decode_blocks, encode_blocks
from checkin_analytics.llm.word_ids import word_ids
from checkin_analytics.runtime import cut_lineage

# A file is closed once it holds so many tokens.
FILE_TOKENS = 4 << 20


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, file_tokens: int = FILE_TOKENS
) -> None:
    """Encode every whole document, append ``end_id`` and write the token files to a new folder.

    A null text counts as empty and gives its end id alone. Rows with a null
    doc_id have no place in the order and are left out. Rows with equal ids are
    all written, next to each other. An empty table gives an empty folder.
    """
    ordered = (
        documents.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, number = word_ids(tokenizer_file), TaskContext.get().partitionId(), 0
        docs: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        tokens: list[np.ndarray] = []

        def file() -> pa.RecordBatch:
            head = np.array([task, number], "<u8").tobytes()
            data = head + b"".join(encode_blocks(np.concatenate(x)) for x in (docs, lengths, tokens))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = encoder.encode(part.column("text"), end_id)
                docs.append(part.column("doc_id").to_numpy())
                lengths.append(np.diff(bounds))
                tokens.append(ids)
                if sum(map(len, tokens)) >= file_tokens:
                    yield file()
                    number, docs, lengths, tokens = number + 1, [], [], []
        if docs:
            yield file()

    files = ordered.mapInArrow(run, "data binary").select(F.col("data").cast("string").alias("value"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files.

    Returns doc_id, task and file (which put files in order), place (from 0 in
    the file), n_tokens, and ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("content"):
                data = memoryview(value.as_buffer())
                task, file = np.frombuffer(data, "<u8", 2).astype(np.int64)
                arrays, at = [], 16
                for _ in range(3):
                    arrays.append(data[at:])
                    at += coded_size(data[at:])
                docs, lengths = decode_blocks(arrays[0]), decode_blocks(arrays[1])
                ends = np.cumsum(lengths)
                first = 0
                while first < len(docs):  # documents of about a million tokens at a time
                    before = int(ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, before + (1 << 20), side="right")))
                    ids = decode_blocks(arrays[2], before, int(ends[last - 1])).astype("<u4")
                    offsets = np.concatenate([[0], (ends[first:last] - before) * 4]).astype(np.int32)
                    n = last - first
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(docs[first:last]), pa.array(np.full(n, task)), pa.array(np.full(n, file)),
                            pa.array(np.arange(first, last)), pa.array(lengths[first:last]),
                            pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                        ],
                        ["doc_id", "task", "file", "place", "n_tokens", "ids"],
                    )
                    first = last

    content = spark.read.format("binaryFile").load(path).select("content")
    return content.mapInArrow(run, "doc_id long, task long, file long, place long, n_tokens long, ids binary")


def with_starts(documents: DataFrame) -> DataFrame:
    """``documents`` of token files, without their ids, with ``start``: the tokens of all documents before each.

    Tokens are added up within each file, and the files' totals, one row a
    file, over the folder.
    """
    documents = cut_lineage(documents.drop("ids"))
    in_file = Window.partitionBy("task", "file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("task", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = documents.groupBy("task", "file").agg(F.sum("n_tokens").alias("total"))
    files = files.select("task", "file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    inside = documents.withColumn("inside", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
    return inside.join(files, ["task", "file"]).withColumn("start", F.col("earlier") + F.col("inside")).drop("earlier", "inside")
