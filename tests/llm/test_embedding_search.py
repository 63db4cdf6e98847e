"""Near-duplicate embeddings and hard negatives against brute force, on small vectors with odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from checkin_analytics.llm.embedding_groups import embedding_groups
from checkin_analytics.llm.hard_negatives import hard_negatives, scan

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>, label INT, data STRING"
NAN = float("nan")
# Null, empty, zero and non-finite vectors, a missing label, another length, and a row without an id.
ODD = [
    (900, None, 0, "x"), (901, [], 0, "x"), (902, [0.0] * 16, 0, "x"), (903, [NAN] * 16, 0, "x"), (904, [None] + [1.0] * 15, 0, "x"),
    (905, [1.0] * 16, None, "x"), (906, [1.0, 2.0], 0, "x"), (None, [1.0] * 16, 0, "x"),
]


def _usable(rows, zero):
    fine = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and (zero or any(r[1]))]
    return list({r[0]: r for r in fine}.values())


@pytest.fixture(scope="module")
def rows():
    """Strangers, tight groups, a group that only a block comparison can count, and a chain."""
    rng = np.random.default_rng(3)
    made = [rng.standard_normal(16) for _ in range(120)]
    for spread, n in ((0.05, 60), (0.2, 60)):
        centre = rng.standard_normal(16)
        made += [centre + spread * rng.standard_normal(16) for _ in range(n)]
    step = np.linspace(0, 1.2, 7)  # each vector is linked only with the next
    made += [np.cos(a) * np.eye(16)[0] + np.sin(a) * np.eye(16)[1] for a in step]
    listed = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(made)]
    return listed + [listed[130], (907, listed[130][1], listed[130][2], "x")] + ODD


def test_links_and_groups_of_embeddings_equal_brute_force(spark, rows):
    got = sorted(tuple(r) for r in embedding_groups(spark.createDataFrame(rows, SCHEMA)).collect())
    links = {r[0]: set() for r in rows if r[0] is not None}
    usable = _usable(rows, zero=False)
    for a in usable:
        for b in usable:
            if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                if x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.93:
                    links[a[0]].add(b[0])
    lowest = {i: i for i in links}
    for _ in links:
        lowest = {i: min([lowest[i], *(lowest[j] for j in links[i])]) for i in links}
    want = sorted((r[0], len(links[r[0]]), lowest[r[0]], lowest[r[0]] == r[0]) for r in rows if r[0] is not None)
    assert got == want
    assert max(len(x) for x in links.values()) > 20


def test_hard_negatives_equal_brute_force(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives(table, F.col("id") % 9 == 0, positives=3, negatives=4).collect())
    usable = [(r[0], np.floor(256 * np.array(r[1])).astype(int), r[2]) for r in _usable(rows, zero=True)]
    want = []
    for anchor, x, label in usable:
        if anchor % 9:
            continue
        ranked = sorted((-int(x @ y), i, other) for i, y, other in usable if i != anchor and len(y) == len(x))
        for s, positive, _ in [r for r in ranked if r[2] == label][:3]:
            fits = [(i, -n) for n, i, other in ranked if other != label and 30 * -s <= 100 * -n <= 90 * -s][:4]
            want += [(anchor, positive, rank, i, -s, n) for rank, (i, n) in enumerate(fits, 1)]
    assert got == sorted(want) and want


def test_scan_drops_rows_before_the_last_column():
    rng = np.random.default_rng(1)
    columns = np.round(rng.standard_normal((32, 5000)) * np.linspace(100, 1, 32)[:, None])
    anchor = columns[:, 7]
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, tuple) and len(key) == 2:
                seen.append(np.size(key[1]))
            return np.asarray(super().__getitem__(key))

    rows, scores = scan(columns.view(Watched), np.ones(5000, bool), anchor, np.array([-(2**62)]), np.array([2**62]), 5)
    exact = anchor @ columns
    assert set(np.argsort(-exact)[:5]) <= set(rows) and (scores == exact[rows]).all()
    assert seen[-1] < 500 < seen[0]


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert embedding_groups(empty).count() == 0
    assert hard_negatives(empty, F.lit(True)).count() == 0
