"""Session-level helpers: the shared checkpoint folder and lineage cuts.

Tables that the result of a batch query is read from stay; the folder is scratch
space that the cluster's retention policy cleans. Other intermediate tables, and all
those of streaming jobs, are deleted once they have been used (``temporary_tables``).

Iterative jobs (connected components, reachability) and streaming jobs keep
their intermediate state in the folder the cluster names in
``spark.checkpoint.dir``. It must be shared storage that survives the loss of
an executor; this library never falls back to an executor-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if none is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative and streaming jobs need a shared "
            "checkpoint folder (set it on the session or call "
            "spark.sparkContext.setCheckpointDir)"
        )
    return root


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A new, unique folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> None:
    """Write rows as Parquet, then delete the shuffle files this took.

    Spark otherwise keeps them until the driver collects garbage, so that a driver
    with much memory lets those of many jobs pile up on the executors' disks.
    """
    conf = rows.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used once per round by the iterative graph jobs, so that neither the plan
    nor a recomputation after an executor loss grows with the round count.
    Writing a table is a single job (an eager ``checkpoint()`` computes the
    last stage twice: once to count, once to save), and the table read back
    carries file-size statistics that the optimizer uses to pick join
    strategies. Row order is not kept; see :func:`cut_lineage_keep_partitions`.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "cut")
    made = _temporary.get()
    if made is not None:
        made.append(path)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables that :func:`cut_lineage` writes inside the block when it ends.

    The block gets a function that does the same as :func:`cut_lineage` for a table needed after it.
    """
    made: list[str] = []
    outer = _temporary.get()
    before = _temporary.set(made)

    def keep(df: DataFrame) -> DataFrame:
        inside = _temporary.set(outer)
        try:
            return cut_lineage(df)
        finally:
            _temporary.reset(inside)

    try:
        yield keep
    finally:
        _temporary.reset(before)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage_keep_partitions(df: DataFrame) -> DataFrame:
    """Like :func:`cut_lineage`, but keeps each partition's rows together and in order.

    A reliable RDD checkpoint in the shared folder: partition i of the result
    is exactly partition i of ``df``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
