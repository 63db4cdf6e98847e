"""Importance resampling against a plain computation, on small texts with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from checkin_analytics.llm import gram_table
from checkin_analytics.llm.importance_sampling import resample

WORDS = "harbour lantern meadow copper violin orchard summit 42 élan 東京 thistle quarry".split()
SCHEMA = "doc_id LONG, text STRING, weight STRING"


def _texts(n, seed):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS, size=int(k))) for k in rng.integers(1, 60, n)]


def _grams(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def _expected(rows, target, longest):
    bucket = lambda g: zlib.crc32(g.encode()) % 10_000
    source = Counter(bucket(g) for r in rows for g in _grams(r[1], longest)[0])
    wanted = Counter(bucket(g) for t in target for g in _grams(t, longest)[0])
    total, of_target = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    made = []
    for doc_id, text, _ in rows:
        grams, words = _grams(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * total / ((source[b] + 1) * of_target))) for b in map(bucket, grams))
        if doc_id is None:
            made.append([None, len(grams), weight, None, None, 0])
            continue
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        made.append([doc_id, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((r for r in made if r[0] is not None and r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[: len(able) // 10], 1):
        r[4] = rank
    return sorted((tuple(r[:5]) for r in made), key=str)


def test_draw_equals_a_plain_computation(spark):
    rows = [(i, t, "x") for i, t in enumerate(_texts(150, 1))]
    rows += [(900, None, "x"), (901, "", "x"), (902, "-- !", "x"), (903, "HARBOUR" * 5000, "x"), (904, "Copper,violin" * 3000, "x"), (None, rows[0][1], "x")]
    target = [*_texts(20, 2), None, ""]
    for longest in (1, 2):
        got = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text STRING"), longest=longest)
        assert sorted((tuple(r) for r in got.collect()), key=str) == _expected(rows, target, longest)


def test_equal_hashes_do_not_merge_different_words(monkeypatch):
    monkeypatch.setattr(gram_table.xxhash, "xxh64_intdigest", lambda gram: len(gram))
    table = gram_table.GramTable(pa.array(["ab cd ab", "cd", None, "ef ab"]), 1, 10_000)
    assert len(set(table.slot.tolist())) == 3
    assert table.count[table.slot].tolist() == [3, 2, 3, 2, 1, 3]
    assert table.text.tolist() == [0, 0, 0, 1, 3, 3]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(empty, empty).count() == 0
    some = spark.createDataFrame([(1, "copper " * 30, "x")], SCHEMA)
    assert [r["rank"] for r in resample(some, empty, percent=100).collect()] == [1]
