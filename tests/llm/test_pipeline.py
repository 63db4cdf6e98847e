"""The corpus pipeline on a small folder of tables, and the queries that learn from labels."""

from __future__ import annotations

import os
import zlib

import corpus_pipeline
from checkin_analytics.llm import queries
from checkin_analytics.llm.labelled import labelled_sample

SCHEMA = "doc_id long, text string, source string"


def _folder(spark, scratch_dir, documents, labels):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_documents_without_labels_are_kept_and_copies_dropped(spark, scratch_dir):
    words = [f"word{i} other{i * 7 % 31} more{i * 3 % 17}" for i in range(60)]
    documents = [(i, " ".join(words[i * 5 : i * 5 + 20]), "a") for i in range(5)]
    documents += [(2, documents[2][1], "a"), (7, documents[3][1] + " end", "b"), (8, "", None), (9, None, "c")]
    folder = _folder(spark, scratch_dir, documents, [(100, 1, 0), (101, 0, 1)])
    kept = corpus_pipeline.drop_repeated_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 8, 9]
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in packed) == [0, 1, 2, 3, 4, 8, 9]
    assert len({r.sequence_id for r in packed}) == 1


def test_filters_take_effect(spark, scratch_dir):
    # Texts made up for the test: bad ones hold other words than good ones.
    good = [(i, f"the river near town {i} is calm in spring and people walk along it", "a") for i in range(0, 2000, 2)]
    bad = [(i, f"zzqx {i} vvkk jjqq xxzz wwvv kkjj qqzz", "a") for i in range(1, 2000, 2)]
    labels = [(i, 1 - i % 2, i % 2) for i in range(1500)]
    folder = _folder(spark, scratch_dir, good + bad, labels)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.drop_toxic_documents):
        kept = stage(spark, documents, folder)
        assert kept.columns == documents.columns
        assert {r.doc_id for r in kept.collect()} == {r[0] for r in good}
    assert corpus_pipeline.run(spark, folder).count() >= 1


def test_only_labels_of_present_documents_are_sampled(spark):
    documents = spark.createDataFrame([(i, "text", "a") for i in range(50, 60)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(1000)], "doc_id long, quality int")
    rows = labelled_sample(documents, labels, "quality", per_class=3).collect()
    assert sorted(r.label for r in rows) == [0, 0, 0, 1, 1, 1]
    assert {r.weight for r in rows} == {5 / 3}


def test_held_out_folds_and_predictions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for query, folds, held, threshold in ((queries.document_quality, 4, 2, 0.7), (queries.document_toxicity, 5, 0, 0.5)):
        rows = query(spark, folder).collect()
        assert rows
        for r in rows:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
            assert r.predicted == int(r.score >= threshold) and 0 <= r.score <= 1
