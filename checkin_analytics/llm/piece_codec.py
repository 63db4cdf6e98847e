"""SentencePiece encoding and decoding of whole texts.

The pieces of a model file form one Aho-Corasick automaton over UTF-8 bytes.
Encoding reads a text once: at each position, the automaton's output links give
every piece that ends there, and each may improve the best score up to that
position (Viterbi). Following the choices back gives the pieces. A character
that is no piece becomes its bytes. All distinct words of a batch are read side
by side in numpy; words start at a space, and no piece reaches past one. Where only
a few long words are left, such as texts without spaces, each is read on by itself.

Scores are log-probabilities. Files of the BPE kind hold merge ranks instead;
by Zipf's law, rank r stands for a log-probability of about -ln(r) less a
constant.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkin_analytics.llm.batches import filled, ranges, text_bytes, text_slices

SPACE = "\u2581"
ROOT = 0
UNKNOWN_COST = 10.0  # below the lowest score of any piece
NORMAL, UNKNOWN, BYTE = 1, 2, 6  # kinds of pieces in a model file
BPE = 2  # kind of model
FEW = 32  # words that are sooner read one by one than side by side


class PieceCodec:
    """One model file; see :func:`piece_codec` for the instance of a process."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        pieces = list(model.pieces)
        scores = piece_scores([p.score for p in pieces], model.trainer_spec.model_type == BPE)
        self.bytes = np.full(256, next(i for i, p in enumerate(pieces) if p.type == UNKNOWN))
        surface = []
        for i, p in enumerate(pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
            surface.append(bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"")
        normal = [i for i, p in enumerate(pieces) if p.type == NORMAL]
        if any(" " in surface[i].decode().lstrip(" ") for i in normal):
            raise ValueError(f"{model_file} has pieces that reach past a space")
        self.sizes = np.array([len(s) for s in surface])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.score = np.array(scores)
        self.unknown = float(min(scores[i] for i in normal)) - UNKNOWN_COST
        self._build([(surface[i], i) for i in normal])

    def _build(self, pieces: list[tuple[bytes, int]]) -> None:
        """Trie, then failure and output links level by level; ``next`` has a transition for every byte."""
        children: list[dict[int, int]] = [{}]
        self.piece = [-1]
        levels: list[list[tuple[int, int, int]]] = []
        for text, number in pieces:
            node = ROOT
            for depth, b in enumerate(text):
                if b not in children[node]:
                    children[node][b] = len(children)
                    if depth == len(levels):
                        levels.append([])
                    levels[depth].append((node, b, len(children)))
                    children.append({})
                    self.piece.append(-1)
                node = children[node][b]
            self.piece[node] = number
        self.piece = np.array(self.piece)
        self.next = np.zeros((len(children), 256), np.int32)
        self.output = np.zeros(len(children), np.int32)  # nearest shorter suffix that is a piece, or the root
        fail = np.zeros(len(children), np.int32)
        for depth, level in enumerate(levels):
            parent, b, node = np.array(level).T
            if depth:
                fail[node] = self.next[fail[parent], b]  # complete: the suffix is shorter
            self.output[node] = np.where(self.piece[fail[node]] >= 0, fail[node], self.output[fail[node]])
            self.next[parent, b] = node
            if depth + 1 < len(levels):
                below = np.array(levels[depth + 1])
                inner = np.unique(below[:, 0])
                self.next[inner] = self.next[fail[inner]]
            leaves = np.setdiff1d(node, np.unique(np.array(levels[depth + 1])[:, 0]) if depth + 1 < len(levels) else [])
            self.next[leaves] = self.next[fail[leaves]]
        self.ending: dict[int, list[tuple[int, int, float]]] = {}

    def _pieces_at(self, state: int) -> list[tuple[int, int, float]]:
        """Length, number and score of every piece that ends in a state, longest first."""
        if state not in self.ending:
            node, found = state if self.piece[state] >= 0 else self.output[state], []
            while node != ROOT:
                piece = int(self.piece[node])
                found.append((int(self.sizes[piece]), piece, float(self.score[piece])))
                node = self.output[node]
            self.ending[state] = found
        return self.ending[state]

    def _read_on(self, word: np.ndarray, at: int, state: int, character: int, places: tuple[np.ndarray, ...]) -> None:
        """Read the bytes of one word from ``at`` on; ``places`` holds its part of best, chosen and back."""
        best, chosen, back = (memoryview(x) for x in places)
        following, text = memoryview(self.next.reshape(-1)), word.tobytes()
        for at in range(at, len(text)):
            place = at + 1
            if text[at] & 0xC0 != 0x80:
                character = at
            state = following[state * 256 + text[at]]
            single, top = False, -math.inf
            for length, piece, score in self._pieces_at(state):
                total = best[place - length] + score
                if total > top:
                    top, chosen[place], back[place] = total, piece, length
                single = single or length == place - character
            if not single and (place == len(text) or text[place] & 0xC0 != 0x80):
                total = best[character] + self.unknown
                if total > top:
                    top, chosen[place], back[place] = total, -1, place - character
            best[place] = top

    def segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of each word end to end, and how many each word has."""
        data, bounds = text_bytes(words)
        sizes = np.diff(bounds)
        if len(data) == 0:
            return np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
        best = np.full(len(data) + len(sizes), -np.inf)  # one place more than bytes for each word
        begin = bounds[:-1] + np.arange(len(sizes))
        best[begin] = 0
        chosen = np.full(len(best), -1)  # the last piece on the best way to a place, -1 for an unknown character
        back = np.zeros(len(best), np.int64)
        state = np.zeros(len(sizes), np.int64)
        character = np.zeros(len(sizes), np.int64)  # where the current character began
        by_size = np.argsort(-sizes, kind="stable")
        longer = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(int(sizes.max())), side="right")
        for at, count in enumerate(longer):
            word = by_size[:count]
            if count < FEW:
                for i in word.tolist():
                    own = slice(begin[i], begin[i] + sizes[i] + 1)
                    self._read_on(data[bounds[i] : bounds[i + 1]], at, int(state[i]), int(character[i]), (best[own], chosen[own], back[own]))
                break
            byte = data[bounds[word] + at]
            character[word] = np.where((byte & 0xC0) != 0x80, at, character[word])
            state[word] = self.next[state[word], byte]
            place = begin[word] + at + 1
            following = np.minimum(at + 1, sizes[word] - 1)
            whole = (at + 1 == sizes[word]) | ((data[bounds[word] + following] & 0xC0) != 0x80)
            single = np.zeros(count, bool)
            node = np.where(self.piece[state[word]] >= 0, state[word], self.output[state[word]])
            going = np.flatnonzero(node != ROOT)
            while len(going):
                piece = self.piece[node[going]]
                length = self.sizes[piece]
                total = best[place[going] - length] + self.score[piece]
                better = total > best[place[going]]
                to = place[going[better]]
                best[to], chosen[to], back[to] = total[better], piece[better], length[better]
                single[going[length == at + 1 - character[word[going]]]] = True
                node[going] = self.output[node[going]]
                going = going[node[going] != ROOT]
            lone = np.flatnonzero(whole & ~single)  # a character that is no piece
            if len(lone):
                length = at + 1 - character[word[lone]]
                total = best[place[lone] - length] + self.unknown
                better = total > best[place[lone]]
                to = place[lone[better]]
                best[to], chosen[to], back[to] = total[better], -1, length[better]
        return self._read_back(data, bounds, begin, sizes, chosen, back)

    def _read_back(
        self, data: np.ndarray, bounds: np.ndarray, begin: np.ndarray, sizes: np.ndarray, chosen: np.ndarray, back: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        found = []
        place, word = begin + sizes, np.arange(len(sizes))
        while True:
            word = word[place[word] > begin[word]]
            if len(word) < FEW:
                break
            at = place[word]
            found.append((word, at - back[at], chosen[at], back[at]))
            place[word] = at - back[at]
        for i in word.tolist():
            ends, at, to, steps = [], int(place[i]), int(begin[i]), memoryview(back)
            while at > to:
                ends.append(at)
                at -= steps[at]
            ends = np.array(ends)
            found.append((np.full(len(ends), i), ends - back[ends], chosen[ends], back[ends]))
        word, start, piece, length = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(start, kind="stable")  # places of later words are higher
        word, start, piece, length = word[order], start[order], piece[order], length[order]
        copies = np.where(piece < 0, length, 1)  # an unknown character gives a piece for each byte
        nth = ranges(np.zeros(len(copies), np.int64), copies)
        word, start, piece = np.repeat(word, copies), np.repeat(start, copies), np.repeat(piece, copies)
        ids = np.where(piece < 0, self.bytes[data[np.minimum(start - word + nth, len(data) - 1)]], piece)
        return ids, np.bincount(word, minlength=len(sizes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the texts end to end, and the n + 1 offsets of the texts in them."""
        units, counts = _units(texts)
        coded = units.dictionary_encode()
        ids, lengths = self.segment(coded.dictionary)
        unit = np.asarray(coded.indices, np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths[unit])])[np.concatenate([[0], np.cumsum(counts)])]
        return ids[ranges((np.cumsum(lengths) - lengths)[unit], lengths[unit])], offsets

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of runs of piece ids; bytes that are no UTF-8 become replacement characters."""
        size = self.sizes[ids]
        data = self.surface[ranges(self.first[ids], size)]
        offsets = np.concatenate([[0], np.cumsum(size)])[bounds]
        values = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        try:
            texts = values.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([v.as_py().decode(errors="replace") for v in values], pa.large_string())
        return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)


def piece_scores(scores: list[float], ranks: bool) -> list[float]:
    """Log-probabilities of pieces, from merge ranks (as negative numbers) if the file holds these."""
    return [-math.log(2 - s) - math.log(math.log(len(scores) + 2)) for s in scores] if ranks else list(scores)


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text, with a space put before it, parted before every run of spaces; and how many parts each has."""
    whole = filled(texts)
    empty = np.asarray(pc.equal(whole, "").to_numpy(zero_copy_only=False), bool)
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    whole = pc.binary_join_element_wise(nothing, whole, space)
    parting = pc.match_substring(whole, "\0")
    marked = pc.replace_substring_regex(whole, "([^ ]) ", "\\1\0 ")
    split = pc.split_pattern(marked, "\0")
    if pc.any(parting).as_py():  # texts that hold the parting mark stay whole
        split = pa.array(
            [[t] if p else s for t, p, s in zip(whole.to_pylist(), parting.to_pylist(), split.to_pylist())], split.type
        )
    counts = np.asarray(pc.list_value_length(split), np.int64)
    units = split.flatten()
    if empty.any():
        units = units.filter(pa.array(~np.repeat(empty, counts)))
        counts = np.where(empty, 0, counts)
    return units, counts


_instances: dict[str, PieceCodec] = {}


def piece_codec(model_file: str) -> PieceCodec:
    """The codec of this process for a model file."""
    if model_file not in _instances:
        _instances[model_file] = PieceCodec(model_file)
    return _instances[model_file]


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ``ids``, the piece ids of every whole text.

    An empty or null text has no ids, repeated rows each get theirs, an empty
    table gives no rows, and other columns do not matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = codec.encode(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ``ids`` and the ``text`` they stand for; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = part.column("ids")
                counts = np.asarray(pc.fill_null(pc.list_value_length(ids), 0), np.int64)
                texts = codec.decode(ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(counts)]))
                texts = pc.if_else(pc.is_valid(ids), texts, None)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, texts.cast(pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids")).mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def checked_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ``ids`` as from :func:`encode_pieces`, and ``decoded_crc32``, the CRC of the text they decode to.

    Both ways are taken in the same task, so the ids leave it only once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = codec.encode(part.column("text"))
                data, ends = text_bytes(codec.decode(ids, bounds))
                data, ends = memoryview(data), ends.tolist()
                crc = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(crc, pa.int64())], ["doc_id", "ids", "decoded_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded_crc32 long")
