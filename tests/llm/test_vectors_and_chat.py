"""Vector searches against brute force, and chat perspectives on small dialogues."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from checkin_analytics.llm import chat_perspectives, exact_search, graph_search

VECTORS = "vec_id long, embedding array<float>, score int"


def _vectors(spark, n=600, size=12):
    made = np.random.default_rng(2).normal(0, 0.3, (n, size)).astype(np.float32)
    made[50:90] = made[40]  # copies
    rows = [(i, v.tolist(), 1) for i, v in enumerate(made)]
    odd = [(n, None, 1), (n + 20, [None] * size, 1), (n + 40, [float("nan")] * size, 1), (n + 41, [], 1)]
    return spark.createDataFrame(rows + odd, VECTORS), made.astype(float)


def test_exact_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK", 250)
    table, vectors = _vectors(spark)
    whole = np.floor(64 * vectors)
    got = {}
    for r in exact_search.exact_top_k(table, F.col("id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 600, 20))
    for q, found in got.items():
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:7]
        assert found == [(i, int(scores[i])) for i in best]


def test_trees_spare_most_products_of_clustered_vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 1, (60, 32))
    vectors = np.floor(64 * (centres[rng.integers(0, 60, 6000)] + 0.1 * rng.normal(0, 1, (6000, 32))))
    vectors[100:400] = vectors[100]  # more copies than a leaf or an answer holds
    ids, asked = np.arange(6000), np.arange(0, 6000, 20)
    search = exact_search.DualTreeSearch(ids, vectors, asked, vectors[asked], 10)
    query, found, score = search.run()
    for q in asked:
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        assert set(found[query == q]) == set(best) and sorted(score[query == q]) == sorted(scores[best])
    assert search.scored < 0.2 * len(asked) * len(ids)


def test_graph_search_finds_most_neighbours(spark):
    table, vectors = _vectors(spark)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = graph_search.nearest_neighbours(table, F.col("id") % 50 == 0, 5).collect()
    right = 0
    for q in range(0, 600, 50):
        cosines = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(600), -cosines)) if i != q][:5]
        right += len({r.vec_id for r in rows if r.query_id == q} & set(best))
    assert right / len(rows) >= 0.9


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (50, [1.0, 0.5], 1), (51, [0.0, 0.0], 1)], VECTORS)
    every = F.col("id") >= 0
    assert exact_search.exact_top_k(table, every, 5).count() == 6
    assert graph_search.nearest_neighbours(table, every, 5).count() == 2
    assert exact_search.exact_top_k(table.limit(0), every, 5).count() == 0
    assert graph_search.nearest_neighbours(table.limit(0), every, 5).count() == 0


def test_every_participant_is_the_assistant_once(spark):
    # A dialogue made up for the test; one message tries to pose as another turn.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "ann", None),
        (1, None, None, "late"), (1, 2, "bob", "Hello"), (2, 0, "system", "alone"), (None, 0, "ann", "lost"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    seen = {r.participant: r for r in chat_perspectives.perspectives(table).collect()}
    assert set(seen) == {"ann", "bob"}
    assert seen["bob"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi <| im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=ann\n<|im_end|>\n<|im_start|>user\nlate<|im_end|>\n"
    )
    spans = lambda r: [r.text[s.start : s.end] for s in r.trained_spans]
    assert spans(seen["bob"]) == ["Hello<|im_end|>\n"] * 2
    assert spans(seen["ann"]) == ["Hi <| im_end|><|im_end|>\n", "<|im_end|>\n"]
    long = spark.range(300).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'ann', 'bob') role", "'word' text")
    whole = chat_perspectives.perspectives(long).collect()
    assert [(r.part, r.n_messages, len(r.trained_spans)) for r in whole] == [(0, 300, 150)] * 2
    parts = chat_perspectives.perspectives(table, part_messages=4).where("participant = 'bob'").orderBy("part").collect()
    assert [r.n_messages for r in parts] == [4, 2] and "".join(r.text for r in parts) == seen["bob"].text
    assert chat_perspectives.perspectives(table.limit(0)).count() == 0
