"""Operators on documents, against the libraries, brute force, round trips and held-out labels."""

from __future__ import annotations

import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from checkin_analytics.llm import (
    integer_blocks,
    near_duplicates,
    packing,
    piece_codec,
    pseudo_likelihood,
    quality,
    token_files,
    toxicity,
)
from checkin_analytics.llm.batches import with_scores

SCHEMA = "doc_id long, text string, score string, label int"
# Texts made up for the tests; the extra columns clash with names that operators use.
ODD_TEXTS = [
    "one two three four five six seven", "One two  three four five six\tseven", "", None, "word", "  ", "word",
    "ünï © code <|endoftext|> it's 12,5", "日本語 a\0b\n c ", "long " * 9000,
]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(ODD_TEXTS)] + [(0, ODD_TEXTS[0], "x", None)], SCHEMA)


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(word_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_file)
    return lambda text, end: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize(
    "values",
    [[], [5], [-(2**63), 2**63 - 1, 0], list(range(300)), [7] * 129, [1] * 200 + [2**40], list(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 400))],
)
def test_integer_blocks_round_trip(values):
    values = np.array(values, np.int64)
    data = integer_blocks.encode_blocks(values)
    assert integer_blocks.coded_size(data + b"more") == len(data)
    assert integer_blocks.decode_blocks(data).tolist() == values.tolist()
    assert integer_blocks.decode_blocks(data, 3, 150).tolist() == values[3:150].tolist()


def test_token_files_hold_every_document_in_order(spark, odd, word_file, expected, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(odd, path, word_file, end_id=2, file_tokens=10)
    rows = token_files.read_token_files(spark, path).orderBy("task", "file", "place").collect()
    assert [r.doc_id for r in rows] == sorted([0, *range(len(ODD_TEXTS))])
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == expected(ODD_TEXTS[r.doc_id], 2)
    starts = token_files.with_starts(token_files.read_token_files(spark, path)).orderBy("start").collect()
    assert [r.start for r in starts] == [sum(r.n_tokens for r in starts[:i]) for i in range(len(starts))]


def test_packing_places_every_token_once(odd, word_file, expected):
    rows = packing.pack(packing.token_pieces(odd, word_file, end_id=1), group=4).collect()
    assert len({r.sequence_id for r in rows}) == -(-sum(r.length for r in rows) // packing.SIZE)
    sequences = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert ids.tolist() == expected(ODD_TEXTS[r.doc_id], 1)[r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= packing.SIZE


def test_pieces_that_cannot_fill_sequences_are_finished_side_by_side(spark):
    pieces = spark.range(45_000).selectExpr("id AS doc_id", "2500L AS length")
    rows = packing.pack(pieces).selectExpr("doc_id", "sequence_id", "sequence_id >> 32 AS task").cache()
    assert rows.select("doc_id").distinct().count() == rows.select("sequence_id").distinct().count() == rows.count() == 45_000
    assert max(r["count"] for r in rows.groupBy("task").count().collect()) <= packing.GROUP


def test_local_search_empties_bins():
    lengths = np.random.default_rng(0).integers(1200, 2500, 2000)
    first = packing.best_fit(lengths, 4096)
    better = packing.empty_bins(lengths, first, 4096)
    assert np.bincount(better, lengths).max() <= 4096
    assert len(np.unique(better)) < len(np.unique(first))


def test_two_of_many_pieces_are_exchanged_for_one():
    lengths = np.array([*range(40, 81), 80, 4015])  # only the two shortest pieces fit in place of the 80
    bins = np.array([0] * 41 + [1, 1])
    fill = np.bincount(bins, lengths).astype(np.int64)
    assert packing._step(lengths, bins, fill, 0, 4096)
    assert fill.tolist() == [sum(range(40, 81)) - 1, 4096]
    assert bins[[0, 1, 41]].tolist() == [1, 1, 0]


def test_a_task_that_is_run_again_packs_alike(spark):
    rng = np.random.default_rng(5)
    rows = [(i, 0, int(n)) for i, n in enumerate(rng.integers(1, 3000, 300))]
    places = []
    for _ in range(2):
        rng.shuffle(rows)
        pieces = spark.createDataFrame([tuple(map(int, r)) for r in rows], "doc_id long, piece long, length long")
        places.append(sorted(tuple(r) for r in packing.pack(pieces).select("doc_id", "sequence_id", "offset").collect()))
    assert places[0] == places[1]


def test_pieces_agree_with_the_library_and_decode_exactly(odd):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    scores = piece_codec.piece_scores([p.score for p in model.pieces], True)
    for piece, score in zip(model.pieces, scores):
        piece.score = score
    model.trainer_spec.model_type = 1  # the library then also looks for the best total score
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    rows = piece_codec.decode_pieces(piece_codec.encode_pieces(odd, path), path).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    total = lambda ids: sum(scores[i] for i in ids)
    for r in rows:
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.text == text
        assert total(r.ids) == pytest.approx(total(library.encode(text)))  # equal scores may be split differently


def test_long_texts_without_spaces(monkeypatch):
    codec = piece_codec.piece_codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = np.random.default_rng(2)
    letters = lambda n: "".join(rng.choice(list("etaoinshr日本語のü\u0378"), n))
    texts = pa.array([letters(n) for n in (3000, 1, 40, 2000)] + [f"{letters(50)} {letters(9)}" for _ in range(60)], pa.large_string())
    found = []
    for few in (0, 32, 10**6):  # all side by side, both, all one by one
        monkeypatch.setattr(piece_codec, "FEW", max(few, 1))
        found.append([x.tolist() for x in codec.encode(texts)])
    assert found[0] == found[1] == found[2]
    monkeypatch.undo()
    long = pa.array([letters(600_000)], pa.large_string())  # over a megabyte
    began = time.process_time()
    ids, bounds = codec.encode(long)
    assert time.process_time() - began < 10
    assert codec.decode(ids, bounds).to_pylist() == long.to_pylist()


def _groups(texts, words):
    """Groups by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        found = (text or "").encode().lower().split()
        runs = [tuple(found[j : j + words]) for j in range(len(found) - words + 1)]
        sets[i] = set(runs or ([tuple(found)] if found else []))
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                alike = sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
                if alike and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group, sets


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(spark, words):
    rng = np.random.default_rng(4)
    texts = dict(enumerate(ODD_TEXTS))
    base = [f"w{i}" for i in rng.integers(0, 5000, 120)]
    for i in range(60):  # a chain of edits, so that some links lead on to others
        base[rng.integers(0, 120)] = f"new{i}"
        texts[100 + i] = " ".join(base)
        texts[200 + i] = " ".join(f"w{j}" for j in rng.integers(0, 5000, 50))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    group, sets = _groups(texts, words)
    rows = near_duplicates.near_duplicates(docs, words).collect()
    assert {r.doc_id: r.component_id for r in rows} == group
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs, words)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_documents_linked_only_by_a_crowded_template_form_one_group(spark):
    template = " ".join(f"t{i}" for i in range(100))
    texts = [template] + [f"{template} " + " ".join(f"own{i}x{j}" for j in range(22)) for i in range(2000)]
    docs = spark.createDataFrame([((i * 7919) % 2001, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs, words=1).collect()
    assert len(rows) == 2001 and {r.component_id for r in rows} == {0}


def test_a_large_group_does_not_meet_every_other_document(spark, monkeypatch):
    """600 copies of a text, and 300 documents that each share half of it: hubs rule out nearly all pairs."""
    base = [f"b{i}" for i in range(200)]
    rows = [(i, i % 2, base[: 190 - i % 7] + [f"c{i}x{j}" for j in range(6)]) for i in range(600)]
    rows += [(1000 + i, 1000 + i, base[:100] + [f"d{i}x{j}" for j in range(100)]) for i in range(300)]
    texts = pa.array([" ".join(words) for _, _, words in rows])
    sets = [s.tobytes() for s in near_duplicates.shingle_sets(texts, 1)]
    table = spark.createDataFrame([(r[0], bytearray(s)) for r, s in zip(rows, sets)], "node long, shingles binary").cache()
    crowd = spark.createDataFrame([(r[0], r[1]) for r in rows], "node long, component long")
    links = spark.createDataFrame([(i % 2, i) for i in range(2, 600)], "a long, b long")
    members = near_duplicates.balls(crowd, links, table)
    assert members.where("ball != node").count() == 598 and members.count() == 900
    faced = []
    compare = near_duplicates._links_of_balls

    def counted(facing, members, sets):
        faced.append(facing.count())
        return compare(facing, members, sets)

    monkeypatch.setattr(near_duplicates, "_links_of_balls", counted)
    found = near_duplicates.crowd_links(members, table).collect()
    assert {tuple(sorted(r)) for r in found} == {(0, 1)}
    assert faced == [0]


def test_a_link_beside_the_hubs_is_found(spark):
    """Two groups whose hubs are not similar, with one member in each that are; and a text near a group but similar to none of it."""
    def sets_of(rows):
        texts = pa.array([" ".join(words) for _, _, words in rows])
        found = [s.tobytes() for s in near_duplicates.shingle_sets(texts, 1)]
        return spark.createDataFrame([(r[0], bytearray(s)) for r, s in zip(rows, found)], "node long, shingles binary")

    w = [f"w{i}" for i in range(140)]
    rows = [(0, 0, w[:100]), (1, 0, w[10:110]), (2, 0, w[1:101]), (10, 10, w[30:130]), (11, 10, w[20:120]), (12, 10, w[31:131]), (20, 20, w[:90] + [f"x{i}" for i in range(22)])]
    crowd = spark.createDataFrame([(r[0], r[1]) for r in rows], "node long, component long")
    links = spark.createDataFrame([(0, 1), (0, 2), (10, 11), (10, 12)], "a long, b long")
    table = sets_of(rows)
    members = near_duplicates.balls(crowd, links, table)
    assert {r.node: r.ball for r in members.collect()} == {0: 0, 1: 0, 2: 0, 10: 10, 11: 10, 12: 10, 20: 20}
    found = {tuple(sorted(r)) for r in near_duplicates.crowd_links(members, table).collect()}
    assert found == {(1, 11)}


def _held_out(spark, data_dir, fit, score, target, threshold):
    from pyspark.sql import functions as F

    folder = os.path.join(data_dir, "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    model = fit(documents, labels, F.col("doc_id") % 5 != 0)
    scored = score(documents, model).join(labels, "doc_id").where("doc_id % 5 = 0")
    right = scored.where((F.col("score") >= threshold) == (F.col(target) == 1)).count()
    return model, right / scored.count()


@pytest.mark.parametrize(
    "fit, score, select, target, threshold",
    [
        (quality.fit_quality, quality.score_quality, quality.keep_good, "quality", 0.7),
        (toxicity.fit_toxicity, toxicity.score_toxicity, toxicity.drop_toxic, "toxic", 0.5),
    ],
)
def test_classifiers_on_held_out_documents(spark, data_dir, odd, fit, score, select, target, threshold):
    model, accuracy = _held_out(spark, data_dir, fit, score, target, threshold)
    assert accuracy >= 0.9
    rows = score(odd, model).collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and all(0 <= r.score <= 1 for r in rows)
    stays = lambda s: s >= threshold if target == "quality" else s < threshold
    assert select(odd, model).columns == odd.columns
    assert select(odd, model).count() == sum(stays(r.score) for r in rows)


def test_words_that_fit_their_context_are_likelier(spark, odd):
    docs = spark.createDataFrame([(i, "red green blue " * 200) for i in range(20)] + [(99, "blue red red green " * 50)], "doc_id long, text string")
    model = pseudo_likelihood.fit_language_model(docs)
    means = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score_likelihood(docs, model).collect()}
    assert means[0] > means[99]
    rows = {r.doc_id: r for r in pseudo_likelihood.score_likelihood(odd, model).collect()}
    assert rows[3].n_words == 0 and rows[3].log_likelihood == 0 and rows[3].mean_log_likelihood is None


def test_empty_tables_give_no_rows(spark, odd, word_file):
    none = odd.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack(packing.token_pieces(none, word_file)).count() == 0
    assert quality.score_quality(none, quality.fit_quality(none, labels)).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count() == 0
    assert pseudo_likelihood.score_likelihood(none, pseudo_likelihood.fit_language_model(none)).count() == 0


def test_scoring_leaves_no_freed_memory_in_the_task_process(spark):
    def held(process="self"):
        with open(f"/proc/{process}/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    def scorer(texts):
        before = held()
        arrays = [np.ones(1 << 17) for _ in range(400)]  # a MB each
        return np.array([os.getpid(), before, held(), len(arrays)], np.float64)

    docs = spark.createDataFrame([(i, "a") for i in range(4)], "doc_id long, text string").coalesce(1)
    process, before, during, _ = (int(r.score) for r in with_scores(docs, scorer, ["doc_id"]).orderBy("doc_id").collect())
    assert during >= before + 200
    assert held(process) < before + 100
