"""Packing tokenized documents into training sequences of a fixed size.

Only documents longer than a sequence are cut. The remaining pieces are placed
by best fit, longest first, and a local search then empties underfull
sequences: it takes the emptiest one and moves its pieces into fuller ones, or
exchanges one or two of its pieces for a single shorter one there. Every step
raises the sum of squared fills, so the search ends; it stops early when no
smaller number of sequences is possible.

Pieces are dealt evenly to tasks of ``GROUP`` pieces; what their underfull
sequences hold is then dealt anew to fewer tasks, so splitting the work costs
almost no sequences. No task takes more than ``GROUP`` pieces: where most pieces
cannot fill sequences, the last tasks finish them side by side, each with the
same mix of lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from checkin_analytics.llm.batches import ranges, return_freed_memory, text_slices
from checkin_analytics.llm.word_ids import word_ids
from checkin_analytics.runtime import cut_lineage

SIZE = 4096
GROUP = 20_000
# Sequences at least this full are final in the first tasks.
FULL_ENOUGH = 0.99


def token_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = SIZE, with_ids: bool = True
) -> DataFrame:
    """Token ids of every whole document with an end id, cut only beyond ``size``.

    Returns per piece: doc_id, piece (from 0), start (the document's ids before
    it), length, ids as little-endian unsigned 32-bit integers, and ids_crc32,
    the CRC of these bytes. Without ``with_ids``, the ids stay in the task. A
    null text counts as empty and gives its end id alone; repeated rows give
    their own pieces; other columns of ``documents`` do not matter.
    """
    schema = StructType(
        [documents.schema["doc_id"], StructField("piece", LongType()), StructField("start", LongType()),
         StructField("length", LongType()), StructField("ids_crc32", LongType())]
        + [StructField("ids", BinaryType())] * with_ids
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = encoder.encode(part.column("text"), end_id)
                counts = np.diff(bounds)
                pieces = -(-counts // size)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = ranges(np.zeros(len(counts), np.int64), pieces)
                length = np.minimum(size, counts[doc] - piece * size)
                ends = np.cumsum(length * 4)
                data = memoryview(ids.astype("<u4")).cast("B")
                crc = [zlib.crc32(data[end - 4 * n : end]) for end, n in zip(ends.tolist(), length.tolist())]
                columns = [pa.array(x, pa.int64()) for x in (piece, piece * size, length, crc)]
                if with_ids:
                    offsets = np.concatenate([[0], ends]).astype(np.int32)
                    columns.append(pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(doc)), *columns], schema.names)
        return_freed_memory()

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """The sequence of each piece: longest first, each into the fullest sequence that takes it."""
    with_room: list[list[int]] = [[] for _ in range(size + 1)]  # open sequences by the room they have
    occupied = np.zeros(size + 1, bool)
    bins = np.empty(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        room = length + int(occupied[length:].argmax())
        if occupied[room]:
            number = with_room[room].pop()
            occupied[room] = bool(with_room[room])
        else:
            number, room, used = used, size, used + 1
        bins[i] = number
        with_room[room - length].append(number)
        occupied[room - length] = True
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, size: int) -> np.ndarray:
    """Empty underfull sequences by moves and exchanges, each of which raises the sum of squared fills."""
    bins = bins.copy()
    fill = np.bincount(bins, lengths, minlength=1).astype(np.int64)
    fewest = -(-int(lengths.sum()) // size)
    stuck = np.zeros(len(fill), bool)
    while np.count_nonzero(fill) > fewest:
        open_bins = np.flatnonzero((fill > 0) & ~stuck)
        if len(open_bins) == 0:
            break
        source = open_bins[fill[open_bins].argmin()]
        while fill[source] and _step(lengths, bins, fill, source, size):
            pass
        stuck[source] = fill[source] > 0
    return bins


def _step(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, source: int, size: int) -> bool:
    """One move or exchange that takes tokens out of ``source`` into a sequence at least as full; False if none is left."""
    mine = np.flatnonzero(bins == source)
    mine = mine[np.argsort(-lengths[mine], kind="stable")]
    # Pieces of one length are alike: one of each is tried alone, and two together.
    new = np.diff(lengths[mine], prepend=0) != 0
    second = np.flatnonzero(~new & np.roll(new, 1))
    twins = [(mine[n - 1], mine[n]) for n in second]
    mine = mine[new]
    room = np.where((fill >= fill[source]) & (fill > 0), size - fill, -1)
    room[source] = -1
    for i in mine:  # a move, to the fullest sequence with room
        fits = np.flatnonzero(room >= lengths[i])
        if len(fits):
            _put(lengths, bins, fill, i, fits[room[fits].argmin()])
            return True
    theirs = np.flatnonzero(room[bins] > 0)
    if len(theirs) == 0:
        return False
    pairs = [(i,) for i in mine] + twins + [(i, j) for n, i in enumerate(mine) for j in mine[n + 1 :]]
    for out in pairs:  # one or two pieces for one shorter piece
        gain = lengths[list(out)].sum() - lengths[theirs]
        gain = np.where(gain <= room[bins[theirs]], gain, 0)
        best = gain.argmax()
        if gain[best] > 0:
            back, target = theirs[best], bins[theirs[best]]
            _put(lengths, bins, fill, back, source)
            for i in out:
                _put(lengths, bins, fill, i, target)
            return True
    return False


def _put(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, i: int, target: int) -> None:
    fill[bins[i]] -= lengths[i]
    fill[target] += lengths[i]
    bins[i] = target


def pack(pieces: DataFrame, size: int = SIZE, group: int = GROUP) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of at most ``size`` tokens.

    ``length`` holds a piece's tokens, from 1 to ``size``. Places have no gaps
    and start at 0; sequence numbers have gaps. Equal rows are placed one by
    one, an empty table gives no rows, and columns named sequence_id or offset
    are replaced.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    left, final, level, largest = pieces, [], 0, max(group, GROUP)
    count, settling = left.count(), True
    while True:
        tasks = max(1, -(-count // group))
        last = tasks == 1 or not settling
        placed = _packed(left, tasks, size, level, last)
        if last:
            final.append(placed)
            break
        placed = cut_lineage(placed)
        final.append(placed.where("sequence_id IS NOT NULL"))
        left = placed.where("sequence_id IS NULL").drop("sequence_id", "offset")
        level += 1
        before, count = count, left.count()
        # Rounds go on while tasks can grow or each round settles half of its pieces.
        settling = group < largest or 2 * count <= before
        group = min(largest, max(group, -(-count * 4 // tasks)))
    whole = final[0]
    for part in final[1:]:
        whole = whole.unionByName(part)
    return whole


def _packed(pieces: DataFrame, tasks: int, size: int, level: int, last: bool) -> DataFrame:
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        # In a fixed order, so that a task that is run again finds the same places.
        table = table.sort_by([(f.name, "ascending") for f in table.schema if not pa.types.is_nested(f.type)])
        lengths = table.column("length").to_numpy().astype(np.int64)
        bins = empty_bins(lengths, best_fit(lengths, size), size)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.concatenate([[True], np.diff(bins[order]) > 0])
        offset = np.empty(len(bins), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        settled = np.full(len(bins), True) if last else np.bincount(bins, lengths)[bins] >= FULL_ENOUGH * size
        number = (np.int64(level) << 56) + (np.int64(TaskContext.get().partitionId()) << 32) + bins
        places = [pa.array(np.where(settled, x, 0), mask=~settled) for x in (number, offset)]
        whole = table.append_column("sequence_id", places[0]).append_column("offset", places[1])
        yield from whole.to_batches(max_chunksize=10_000)

    # Every partition deals its pieces in the order of their lengths, one to each task in turn.
    turn = F.monotonically_increasing_id() % 2**33 + F.xxhash64(F.spark_partition_id()) % tasks
    dealt = pieces.sortWithinPartitions("length").withColumn("sequence_id", F.pmod(turn, F.lit(tasks)).cast("int"))
    return dealt.repartitionById(tasks, "sequence_id").drop("sequence_id").mapInArrow(run, schema)
