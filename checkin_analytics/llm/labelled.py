"""Bounded samples of labelled documents, and fitting a model on one inside a Spark task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkin_analytics.llm.batches import return_freed_memory
from checkin_analytics.runtime import cut_lineage


def labelled_sample(
    documents: DataFrame, labels: DataFrame, target: str, per_class: int, eligible: Column | None = None
) -> DataFrame:
    """At most ``per_class`` labelled documents of each class: doc_id, text, label, weight.

    Only labels of documents that are in the table count.

    Rows are taken in the order of a hash of their id, so the same tables give
    the same sample. ``weight`` restores the shares that the classes have among
    all eligible labels. A document labelled twice counts as 1 if either row
    says so; labels other than 0 and 1 are left out. The sample's ids are
    broadcast: there are 2 * per_class of them at most.
    """
    marked = labels if eligible is None else labels.where(eligible)
    marked = (
        marked.where(F.col(target).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(target).cast("int").alias("label"))
    )
    marked = cut_lineage(marked.join(documents.select("doc_id"), "doc_id", "left_semi"))
    totals = {r["label"]: r["n"] for r in marked.groupBy("label").agg(F.count("*").alias("n")).collect()}
    picked = None
    for label, total in sorted(totals.items()):
        one = (
            marked.where(F.col("label") == label)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
            .withColumn("weight", F.lit(total / min(total, per_class)))
        )
        picked = one if picked is None else picked.unionByName(one)
    if picked is None:
        picked = marked.withColumn("weight", F.lit(1.0))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], dict]) -> dict:
    """Fit a model on a bounded sample in one Spark task; only the model reaches the driver.

    The rows are put in the order of their ids first, so the model does not
    depend on how the input was split. The model's ``classes`` is the number of
    different labels it was fitted on; with fewer than two it can't tell documents apart.
    """

    columns = {c: [] for c in ("doc_id", "text", "label", "weight")}

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = pd.concat(list(parts) or [pd.DataFrame(columns)])
        whole = whole.sort_values(["doc_id", "text"], kind="stable").reset_index(drop=True)
        model = pickle.dumps({**fit(whole), "classes": whole["label"].nunique()})
        del whole
        return_freed_memory()
        yield pd.DataFrame({"model": [model]})

    row = sample.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(row["model"]) if row else {**fit(pd.DataFrame(columns)), "classes": 0}
