"""Token ids of whole texts by the tokenizers library, computed once per distinct word.

For tokenizers that drop white space, the ids of a text are the ids of its
white-space-separated words end to end. Words repeat far more often than they
differ, so each worker process keeps the ids of the words it has met.
"""

from __future__ import annotations

import os
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from checkin_analytics.llm.batches import ascii_lower, distinct_words, ranges

# Words whose ids a worker keeps; it starts afresh when there are more.
KEPT_WORDS = 1_000_000
# Words that are encoded as one text, with a mark between them.
RUN = 500
MARKS = "©®§¶¤|"
# Tokenizers that lower-case texts and part letters from punctuation give the same ids
# for the parts, of which there are fewer different ones than of whole words.
PUNCTUATION = "([a-z])([.,;:!?|*#$%&()])"


class WordIds:
    """Encodes texts with one tokenizer file; see :func:`word_ids` for the instance of a process."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        encode = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        if encode("one two\n3 ") != encode("one") + encode("two") + encode("3"):
            raise ValueError(f"{tokenizer_file} keeps white space; texts can't be encoded word by word")
        self._parts = all(encode(f"Ab{p}") == encode("ab") + encode(p) for p in PUNCTUATION.split("[")[2][:-2])
        self._mark, self._mark_id = next((m, encode(m)[0]) for m in MARKS if len(encode(m)) == 1)
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._first = np.zeros(1 << 16, np.int64)  # starts of the kept words' ids, and where the next will start
        self._ids = np.zeros(1 << 18, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids end to end."""
        plain = [w for w in words if self._mark not in w]
        runs = [f" {self._mark} ".join(plain[i : i + RUN]) + f" {self._mark}" for i in range(0, len(plain), RUN)]
        coded = self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in coded)])
        marks = np.flatnonzero(ids == self._mark_id)
        lengths = np.diff(marks, prepend=-1) - 1
        ids = ids[ids != self._mark_id]
        if len(plain) == len(words):
            return lengths, ids
        # The few words that hold the mark itself are encoded one by one.
        pieces = iter(np.split(ids, np.cumsum(lengths)[:-1]) if len(plain) else [])
        all_ids = [
            np.array(self._tokenizer.encode(w, add_special_tokens=False).ids, np.uint32) if self._mark in w else next(pieces)
            for w in words
        ]
        return np.array([len(x) for x in all_ids], np.int64), np.concatenate(all_ids)

    def _numbers(self, words: list[str]) -> np.ndarray:
        found = np.fromiter(map(self._number.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        if len(missing) == 0:
            return found
        if self._number and len(self._number) + len(missing) > KEPT_WORDS:
            self._forget()
            return self._numbers(words)
        new = [words[i] for i in missing]
        lengths, ids = self._encode(new)
        found[missing] = np.arange(len(self._number), len(self._number) + len(new))
        had, start = len(self._number), int(self._first[len(self._number)])
        self._first = _with_room(self._first, had + len(new) + 1)
        self._ids = _with_room(self._ids, start + len(ids))
        self._first[had + 1 : had + 1 + len(new)] = start + np.cumsum(lengths)
        self._ids[start : start + len(ids)] = ids
        self._number.update(zip(new, found[missing].tolist()))
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every text followed by ``end_id``, end to end, and the n + 1 offsets of the texts in them.

        A null text counts as the empty text.
        """
        if self._parts and not pc.any(pc.match_substring(texts, "<|")).as_py():  # texts may hold special tokens
            texts = pc.replace_substring_regex(ascii_lower(texts), PUNCTUATION, "\\1 \\2")
        bounds, codes, words = distinct_words(texts)
        word = self._numbers(words.to_pylist())[codes]
        lengths = self._first[word + 1] - self._first[word]
        in_text = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        offsets = in_text + np.arange(len(bounds))
        ids = np.empty(offsets[-1], np.uint32)
        ends = np.zeros(len(ids), bool)
        ends[offsets[1:] - 1] = True
        ids[ends] = end_id
        ids[~ends] = self._ids[ranges(self._first[word], lengths)]
        return ids, offsets


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    """The array, or a longer copy if it has fewer than ``size`` places."""
    if len(array) >= size:
        return array
    longer = np.zeros(max(size, 2 * len(array)), array.dtype)
    longer[: len(array)] = array
    return longer


_instances: dict[str, WordIds] = {}


def word_ids(tokenizer_file: str) -> WordIds:
    """The encoder of this process for a tokenizer file."""
    if tokenizer_file not in _instances:
        _instances[tokenizer_file] = WordIds(tokenizer_file)
    return _instances[tokenizer_file]
