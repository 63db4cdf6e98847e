"""Distinct word n-grams of a batch of texts, in an open-addressed table of NumPy arrays.

An n-gram's key is its xxhash64. A slot is an n-gram's own only if the bytes are
equal too, so two n-grams with one hash still get two slots. Each slot holds the
n-gram's bucket and how often it occurs; each occurrence knows its slot.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash

from checkin_analytics.llm.batches import ascii_lower, ranges, text_bytes

# Bytes that words are made of: digits, small letters and everything beyond ASCII.
_IN_WORD = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])


def words_of(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts with a space after each, each word's start and end there, and the n + 1 offsets of the texts in the words."""
    data, bounds = text_bytes(ascii_lower(texts))
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IN_WORD[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    cut = bounds[:-1][np.diff(bounds) > 0]  # a word never runs on into the next text
    first[cut] = inside[cut]
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    last[cut[1:] - 1] = inside[cut[1:] - 1]
    lengths = np.flatnonzero(last) + 1 - starts
    new_ends = np.cumsum(lengths + 1) - 1
    spaced = np.full(int(new_ends[-1]) + 1 if len(new_ends) else 0, 32, np.uint8)
    spaced[ranges(new_ends - lengths, lengths)] = data[ranges(starts, lengths)]
    return spaced.tobytes(), new_ends - lengths, new_ends, np.searchsorted(starts, bounds)


class GramTable:
    """The n-grams of 1 to ``longest`` words of some texts.

    ``slot`` names the slot of each occurrence, ``text`` the text that it is in
    (ascending for each n); ``bucket`` and ``count`` belong to the slots.
    """

    def __init__(self, texts: pa.Array, longest: int, buckets: int) -> None:
        spaced, starts, ends, bounds = words_of(texts)
        self.words = np.diff(bounds)
        owner = np.repeat(np.arange(len(texts)), self.words)
        grams: list[bytes] = []
        held = []
        for n in range(1, longest + 1):
            at = np.arange(max(0, len(starts) - n + 1))
            at = at[owner[at] == owner[at + n - 1]]
            grams += [spaced[a:b] for a, b in zip(starts[at].tolist(), ends[at + n - 1].tolist())]
            held.append(owner[at])
        self.text = np.concatenate(held)
        self._intern(grams)
        used = np.flatnonzero(self._holder >= 0)
        self.bucket = np.zeros(len(self._holder), np.int64)
        self.bucket[used] = [zlib.crc32(grams[i]) % buckets for i in self._holder[used].tolist()]
        self.count = np.bincount(self.slot, minlength=len(self._holder))

    def _intern(self, grams: list[bytes]) -> None:
        """Find each occurrence's slot, moving on by one while another n-gram holds it."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        values = np.empty(len(grams), object)
        values[:] = grams
        size = 1 << max(4, (2 * len(grams)).bit_length())
        self._holder = np.full(size, -1)  # the occurrence that took the slot
        at = (keys & np.uint64(size - 1)).astype(np.int64)
        self.slot = np.zeros(len(grams), np.int64)
        waiting = np.arange(len(grams))
        while len(waiting):
            free = waiting[self._holder[at[waiting]] < 0]
            self._holder[at[free]] = free
            holder = self._holder[at[waiting]]
            own = keys[holder] == keys[waiting]
            own[own] = values[holder[own]] == values[waiting[own]]
            self.slot[waiting[own]] = at[waiting[own]]
            waiting = waiting[~own]
            at[waiting] = (at[waiting] + 1) & (size - 1)
