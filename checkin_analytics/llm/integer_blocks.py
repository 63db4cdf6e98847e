"""Patched frame-of-reference coding of integer arrays, in numpy.

Values are coded in blocks of 128. Each block stores its minimum and packs the
differences to it at the width that ``PERCENTILE`` per cent of them need; what
the others have beyond that width goes to the block's exception list. An index
of block starts lets a reader decode any range without the rest.

Layout, all little-endian: number of values (8 bytes), number of blocks + 1
starts (4 bytes each, from the first block), then the blocks. A block is its
minimum (8 bytes), width (1), number of exceptions (1), the packed differences
(16 bytes for each bit of width), exception positions (1 byte each) and the
high parts of the exceptions (8 bytes each). The last block is filled up with
its last value.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
PERCENTILE = 90
HEAD = 10
RUN = 512  # blocks coded at once, so that memory in use stays small


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each unsigned value needs."""
    found = np.zeros(values.shape, np.int64)
    rest = values.copy()
    for shift in (32, 16, 8, 4, 2, 1):
        high = rest >= np.uint64(1 << shift)
        found += high * shift
        rest = np.where(high, rest >> np.uint64(shift), rest)
    return found + (rest > 0)


def encode_blocks(values: np.ndarray) -> bytes:
    """Code an array of integers within the range of int64."""
    values = np.asarray(values, np.int64)
    count = len(values)
    if count == 0:
        return np.zeros(1, "<u8").tobytes() + np.zeros(1, "<u4").tobytes()
    blocks = np.concatenate([values, np.full(-count % BLOCK, values[-1])]).reshape(-1, BLOCK)
    parts = [_encode_run(blocks[i : i + RUN]) for i in range(0, len(blocks), RUN)]
    starts = np.concatenate([[0], np.cumsum(np.concatenate([sizes for sizes, _ in parts]))])
    if starts[-1] >= 1 << 32:
        raise ValueError("too many values for one coded array")
    return np.array([count], "<u8").tobytes() + starts.astype("<u4").tobytes() + b"".join(data for _, data in parts)


def _encode_run(blocks: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The coded blocks, and the size of each."""
    low = blocks.min(axis=1)
    rest = blocks.astype(np.uint64) - low.astype(np.uint64)[:, None]  # wraps to the true difference
    bits = _bits(rest)
    width = np.partition(bits, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    beyond = bits > width[:, None]
    exceptions = beyond.sum(axis=1)
    sizes = HEAD + BLOCK // 8 * width + 9 * exceptions
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(starts[-1], np.uint8)
    head = np.concatenate(
        [low.astype("<i8").view(np.uint8).reshape(-1, 8), width[:, None].astype(np.uint8), exceptions[:, None].astype(np.uint8)],
        axis=1,
    )
    out[starts[:-1, None] + np.arange(HEAD)] = head
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        as_bytes = rest[own].astype("<u8").view(np.uint8).reshape(len(own), BLOCK, 8)[:, :, : (w + 7) // 8]
        unpacked = np.unpackbits(as_bytes, axis=2, count=w, bitorder="little")
        packed = np.packbits(unpacked.reshape(len(own), -1), axis=1, bitorder="little")
        out[starts[own, None] + HEAD + np.arange(packed.shape[1])] = packed
    block, position = np.nonzero(beyond)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    lists = starts[block] + HEAD + BLOCK // 8 * width[block]
    out[lists + nth] = position
    high = np.where(width[block] < 64, rest[block, position] >> np.minimum(width[block], 63).astype(np.uint64), 0)
    out[(lists + exceptions[block] + 8 * nth)[:, None] + np.arange(8)] = high.astype("<u8").view(np.uint8).reshape(-1, 8)
    return sizes, out.tobytes()


def coded_size(data: memoryview | bytes) -> int:
    """Bytes that the coded array at the start of ``data`` takes."""
    blocks = -(-int(np.frombuffer(data, "<u8", 1)[0]) // BLOCK)
    return 8 + 4 * (blocks + 1) + int(np.frombuffer(data, "<u4", 1, 8 + 4 * blocks)[0])


def decode_blocks(data: memoryview | bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The values from ``start`` to ``stop`` of a coded array; only their blocks are read."""
    count = int(np.frombuffer(data, "<u8", 1)[0])
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.zeros(0, np.int64)
    total = -(-count // BLOCK)
    index = np.frombuffer(data, "<u4", total + 1, 8).astype(np.int64)
    first, last = start // BLOCK, -(-stop // BLOCK)
    body = np.frombuffer(data, np.uint8, int(index[last] - index[first]), 12 + 4 * total + int(index[first]))
    starts = index[first:last] - index[first]
    head = body[starts[:, None] + np.arange(HEAD)]
    low = np.ascontiguousarray(head[:, :8]).view("<i8").ravel()
    width, exceptions = head[:, 8].astype(np.int64), head[:, 9].astype(np.int64)
    rest = np.zeros((last - first, BLOCK), np.uint64)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        packed = body[starts[own, None] + HEAD + np.arange(BLOCK // 8 * w)]
        unpacked = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, w)
        as_bytes = np.zeros((len(own), BLOCK, 8), np.uint8)
        as_bytes[:, :, : (w + 7) // 8] = np.packbits(unpacked, axis=2, bitorder="little")
        rest[own] = as_bytes.view("<u8")[:, :, 0]
    block = np.repeat(np.arange(last - first), exceptions)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    lists = starts[block] + HEAD + BLOCK // 8 * width[block]
    position = body[lists + nth]
    high = np.ascontiguousarray(body[(lists + exceptions[block] + 8 * nth)[:, None] + np.arange(8)]).view("<u8").ravel()
    rest[block, position] |= high << np.minimum(width[block], 63).astype(np.uint64)
    values = (rest + low.astype(np.uint64)[:, None]).view(np.int64).ravel()
    return values[start - first * BLOCK : stop - first * BLOCK]
