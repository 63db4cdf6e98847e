"""Helpers for Python functions that run on Arrow batches of texts inside Spark tasks.

Batches are cut by text size, so memory stays bounded however long the
documents are, and texts are split into *distinct* words per batch, so that
work done per word is done once for the many times a word occurs.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

# Text bytes handled at once; a single longer text still forms one slice.
SLICE_BYTES = 1 << 20


def _c_function(name: str) -> Callable[..., int] | None:
    return getattr(ctypes.CDLL(None), name, None) if sys.platform == "linux" else None  # missing in some C libraries


def _reuse_freed_memory() -> None:
    """Let the process keep the memory of freed arrays for the next ones.

    By default, the C library gives large arrays back to the system at once,
    and fetching fresh pages for every slice can cost more than the work on it.
    """
    option = _c_function("mallopt")
    if option:
        trim_threshold, mmap_threshold = -1, -3
        option(mmap_threshold, 256 << 20)
        option(trim_threshold, 512 << 20)


_reuse_freed_memory()


def return_freed_memory() -> None:
    """Give freed memory back to the system at the end of a task, as Spark keeps its Python processes for later ones."""
    pa.default_memory_pool().release_unused()
    trim = _c_function("malloc_trim")
    if trim:
        trim(0)


def text_slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes together."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    start, done = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def filled(texts: pa.Array) -> pa.LargeStringArray:
    """The texts with null as the empty text, with 64-bit offsets."""
    return pc.fill_null(texts.cast(pa.large_string()), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts end to end, and the n + 1 offsets of the texts in them."""
    whole = filled(texts)
    if len(whole) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = whole.buffers()
    bounds = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def ascii_lower(texts: pa.Array) -> pa.LargeStringArray:
    """The texts with A-Z in lower case and every other byte as it is."""
    data, bounds = text_bytes(texts)
    lowered = data.tobytes().translate(_LOWER)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(lowered))


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space.

    Returns the n + 1 offsets of the texts in the word sequence, the number of
    each word in the list of distinct words, and that list.
    """
    split = pc.ascii_split_whitespace(filled(texts))
    counts = np.asarray(pc.list_value_length(split), dtype=np.int64)
    words = split.flatten()
    real = pc.not_equal(words, "")  # white space at either end of a text leaves an empty word
    holds = np.asarray(real.to_numpy(zero_copy_only=False), dtype=bool)
    if not holds.all():
        owner = np.repeat(np.arange(len(counts)), counts)[holds]
        counts = np.bincount(owner, minlength=len(counts))
        words = words.filter(real)
    coded = words.dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return offsets, np.asarray(coded.indices, dtype=np.int64), coded.dictionary


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every (start, length) run, end to end."""
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def with_scores(
    docs: DataFrame,
    scorer: Callable[[pa.Array], np.ndarray],
    carry: Sequence[str],
    output: str = "score",
    at_least: float | None = None,
    below: float | None = None,
    text: str = "text",
) -> DataFrame:
    """The carried columns with a score for every whole text, computed in one map over ``docs``.

    With ``at_least`` or ``below``, only rows on that side of the threshold stay
    and the score column is left out, so a filter needs no join back.
    """
    selecting = at_least is not None or below is not None
    wanted = list(dict.fromkeys([*carry, text]))
    fields = [docs.schema[c] for c in carry]
    schema = StructType(fields if selecting else [f for f in fields if f.name != output] + [StructField(output, DoubleType())])
    kept = [c for c in carry if selecting or c != output]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                scores = scorer(part.column(text))
                columns = [part.column(c) for c in kept]
                if selecting:
                    stays = np.ones(len(scores), bool)
                    if at_least is not None:
                        stays &= scores >= at_least
                    if below is not None:
                        stays &= scores < below
                    yield pa.RecordBatch.from_arrays(columns, kept).filter(pa.array(stays))
                else:
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64())], [*kept, output])
        return_freed_memory()

    return docs.select(*wanted).mapInArrow(run, schema)
