"""Toxicity from a linear classifier on character n-grams scaled by naive Bayes ratios.

After Wang and Manning, "Baselines and Bigrams" (ACL 2012): a text is the set
of character n-grams inside its lower-cased words (a blank marks each word's
ends). Every n-gram is scaled by the log ratio of the shares of toxic and clean
documents that hold it, and a regularized logistic regression is fitted on the
scaled features. N-grams whose ratio is within chance of zero are left out, so
a single insult stands out in a text of any length.

The classifier is fitted on a bounded sample of labelled documents
(``per_class`` of each class, whole texts); every document is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from checkin_analytics.llm.batches import distinct_words, ranges, text_slices, with_scores
from checkin_analytics.llm.labelled import fit_in_task, labelled_sample

SIZES = (3, 4, 5, 6)
BUCKET_BITS = 21
BUCKETS = 1 << BUCKET_BITS  # n-grams are hashed into so many features
FEATURES = 50_000
CHANCE = 3.5  # standard errors from zero that a log ratio must reach
PER_CLASS = 5000
FIT_BYTES = 1 << 19  # of text taken at once in fitting, as every character begins several n-grams

TOXIC_FROM = 0.5


def word_features(words: pa.Array, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of each word as (word, feature) pairs in word order; ``number`` gives a bucket's feature, or -1."""
    if len(words) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    joined = " " + " ".join(pc.utf8_lower(words).to_pylist()) + " "
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    word = np.cumsum(codes == 32, dtype=np.int32) - 1  # a word's leading blank counts as its own
    blanks = np.append(np.flatnonzero(codes == 32), len(codes)).astype(np.int32)
    left = blanks[word + 1] - np.arange(len(codes), dtype=np.int32)  # characters up to the blank after the word
    owners, features = [], []
    rolled = codes.astype(np.uint64)
    for n in range(2, max(SIZES) + 1):
        rolled = rolled[: len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n in SIZES:
            mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            feature = number[mixed >> np.uint64(64 - BUCKET_BITS)]
            found = np.flatnonzero((feature >= 0) & (left[: len(rolled)] >= n - 1))
            owners.append(word[found])
            features.append(feature[found])
    owner, feature = np.concatenate(owners), np.concatenate(features)
    order = np.argsort(owner, kind="stable")
    return owner[order].astype(np.int64), feature[order].astype(np.int64)


def document_features(texts: pa.Array, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features as (text, feature) pairs."""
    bounds, codes, words = distinct_words(texts)
    owner, feature = word_features(words, number)
    held = np.bincount(owner, minlength=len(words))
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    telling = held[codes] > 0
    pair = np.unique(doc[telling] * np.int64(max(1, len(words))) + codes[telling])
    doc, word = np.divmod(pair, max(1, len(words)))
    found = feature[ranges((np.cumsum(held) - held)[word], held[word])]
    both = np.unique(np.repeat(doc, held[word]) * np.int64(BUCKETS) + found)
    return np.divmod(both, BUCKETS)


def fit_classifier(sample: pd.DataFrame, rounds: int = 300, penalty: float = 1e-4) -> dict:
    """Fit on rows of text, label and weight.

    With no rows, or rows of one class only, the model gives every document the
    share of label 1 (one half without rows).
    """
    label = sample["label"].to_numpy(np.float64)
    weight = sample["weight"].to_numpy(np.float64)
    share = float((label * weight).sum() / weight.sum()) if len(label) else 0.5
    start = float(np.log(np.clip(share, 1e-3, 1 - 1e-3) / np.clip(1 - share, 1e-3, 1 - 1e-3)))
    if len(np.unique(label)) < 2:
        return {"weights": np.zeros(BUCKETS, np.float32), "start": start}
    batch = pa.RecordBatch.from_arrays([pa.array(sample["text"], pa.large_string())], ["text"])

    def features(number: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        done = 0
        for part in text_slices(batch, limit=FIT_BYTES):
            doc, feature = document_features(part.column("text"), number)
            yield doc + done, feature
            done += part.num_rows

    holding = np.zeros((2, BUCKETS))
    for doc, feature in features(np.arange(BUCKETS, dtype=np.int32)):
        for c in (0, 1):
            holding[c] += np.bincount(feature[label[doc] == c], minlength=BUCKETS)
    clean, toxic = holding + 1
    ratio = np.log(toxic / ((label == 1).sum() + 2)) - np.log(clean / ((label == 0).sum() + 2))
    certain = np.abs(ratio) / np.sqrt(1 / toxic + 1 / clean)
    chosen = np.argsort(-certain, kind="stable")[:FEATURES]
    chosen = np.sort(chosen[certain[chosen] >= CHANCE])
    number = np.full(BUCKETS, -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    pairs = list(features(number))
    doc, feature = (np.concatenate([p[i] for p in pairs]) for i in (0, 1))
    weights, start = _logistic(doc, feature, ratio[chosen], label, weight / weight.sum(), start, rounds, penalty)
    full = np.zeros(BUCKETS, np.float32)
    full[chosen] = weights * ratio[chosen]
    return {"weights": full, "start": start}


def _logistic(
    doc: np.ndarray, feature: np.ndarray, ratio: np.ndarray, label: np.ndarray, weight: np.ndarray,
    start: float, rounds: int, penalty: float,
) -> tuple[np.ndarray, float]:
    """Weighted logistic regression on the scaled features, by Adam over the whole sample."""
    scaled = ratio[feature]
    at = np.zeros(len(ratio) + 1)
    at[-1] = start
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, rounds + 1):
        logit = np.bincount(doc, at[feature] * scaled, minlength=len(label)) + at[-1]
        error = (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - label) * weight
        slope = np.append(np.bincount(feature, error[doc] * scaled, minlength=len(ratio)) + penalty * at[:-1], error.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        at -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return at[:-1], float(at[-1])


def classifier_scores(model: dict, texts: pa.Array) -> np.ndarray:
    """Probability of label 1 for every whole text; null counts as the empty text."""
    number = np.where(model["weights"] != 0, np.arange(BUCKETS), -1).astype(np.int32)
    doc, feature = document_features(texts, number)
    logit = np.bincount(doc, model["weights"][feature], minlength=len(texts)) + model["start"]
    return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, eligible: Column | None = None, per_class: int = PER_CLASS
) -> dict:
    """Fit the classifier on labelled documents; ``eligible`` picks the label rows to learn from."""
    return fit_in_task(labelled_sample(documents, labels, "toxic", per_class, eligible), fit_classifier)


def score_toxicity(documents: DataFrame, model: dict, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The carried columns and ``score``, the probability that a document is toxic.

    Null texts are scored as empty ones, repeated rows each get their score, an
    empty table gives no rows, and other columns do not matter. A carried
    column named score is replaced.
    """
    return with_scores(documents, lambda texts: classifier_scores(model, texts), carry)


def drop_toxic(documents: DataFrame, model: dict, below: float = TOXIC_FROM) -> DataFrame:
    """The documents, with all their columns, whose score is under ``below``.

    Where the model had no labels of both classes to learn from, all documents stay.
    """
    if model["classes"] < 2:
        return documents
    return with_scores(documents, lambda texts: classifier_scores(model, texts), documents.columns, below=below)
