"""Result tables of streaming jobs: one folder of changes per batch, compacted from time to time.

A version of the table is its latest *base*, which holds every key once, and
the changes after it. Folders appear complete, by a rename, and are never written
again, so a reader sees one version or the next and a batch that is tried again
changes nothing. After ``COMPACT_AFTER`` changes, a new base takes their place.
What it replaces stays until the base after it, so that running readers can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from checkin_analytics.runtime import write_table

COMPACT_AFTER = 10


def _files(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it names it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def write_once(rows: DataFrame, target: str) -> bool:
    """Write rows into a folder that appears when it is complete; False, and nothing done, if it exists."""
    spark = rows.sparkSession
    files, where = _files(spark, target)
    if files.exists(where):
        return False
    attempt = f"{target.rsplit('/', 1)[0]}/_attempt-{uuid.uuid4().hex}"  # readers pass over such names
    write_table(rows, attempt)
    if not files.rename(_files(spark, attempt)[1], where):
        raise RuntimeError(f"cannot rename {attempt} to {target}")
    return True


class VersionedTable:
    """A table in one folder, updated batch by batch.

    ``merge`` reduces the rows of several batches to the current row of each key.
    The table belongs to one stream: batch numbers must not start again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge
        self._made: set[str] = set()  # folders of this run, the only ones it may delete

    def _numbers(self, kind: str) -> list[int]:
        files, where = _files(self.spark, self.path)
        names = [f.getPath().getName() for f in files.listStatus(where)] if files.exists(where) else []
        return sorted(int(name.split("-")[1]) for name in names if name.startswith(f"{kind}-"))

    def _folder(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}-{number:012d}"

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        if write_once(rows, self._folder(kind, number)):
            self._made.add(self._folder(kind, number))

    def has(self, batch_id: int) -> bool:
        """Whether a batch's changes are in the table."""
        return batch_id in self._numbers("changes") or any(base >= batch_id for base in self._numbers("base"))

    def changes(self, batch_id: int) -> DataFrame:
        """What one recent batch wrote."""
        return self.spark.read.schema(self.schema).parquet(self._folder("changes", batch_id))

    def current(self) -> DataFrame:
        """The current row of every key."""
        bases = self._numbers("base")[-1:]
        parts = [self._folder("base", n) for n in bases]
        parts += [self._folder("changes", n) for n in self._numbers("changes") if not bases or n > bases[0]]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*parts))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's changes, once, and compact the table when it is time."""
        self._write(rows, "changes", batch_id)
        bases = self._numbers("base")
        last = bases[-1] if bases else -1
        if sum(n > last for n in self._numbers("changes")) < COMPACT_AFTER:
            return
        self._write(self.current(), "base", batch_id)
        replaced = [self._folder("changes", n) for n in self._numbers("changes") if n <= last] + [self._folder("base", n) for n in bases[:-1]]
        for folder in self._made.intersection(replaced):
            files, where = _files(self.spark, folder)
            files.delete(where, True)
            self._made.remove(folder)
