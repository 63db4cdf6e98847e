"""Document quality from a small convolutional network over bytes, written in numpy.

A document's UTF-8 bytes are covered by overlapping sections, the last one
ending with the document. Learned filters slide over every section in steps of
two bytes; the strongest response of each filter in a section is kept
(max-pooling), and the mean and the maximum of these over all sections are
combined into one probability. Ordinary prose makes many different filters
respond somewhere in a section, while repetition, symbol noise, shouting and
tables do not, so the pooled responses tell them apart.

The network is fitted on a bounded sample of labelled documents
(``per_class`` of each class, whole texts); every document is scored whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from checkin_analytics.llm.batches import ranges, text_bytes, with_scores
from checkin_analytics.llm.labelled import fit_in_task, labelled_sample

WIDTH = 8  # bytes that a filter sees
HOP = 2  # bytes between two positions of a filter
SECTION = 512  # bytes in a section
STEP = SECTION - 2 * WIDTH  # sections overlap, so that no filter position is lost between them
FILTERS = 32
CHANNELS = 4  # learned numbers for each byte value
CHUNK = 32  # sections that are convolved at once: their windows fit a core's cache

PER_CLASS = 5000
KEEP_FROM = 0.7


def sections(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sections of every document as rows of byte values + 1 (0 is padding), and how many each document has."""
    sizes = np.diff(bounds)
    counts = np.maximum(1, -(-(sizes - (SECTION - STEP)) // STEP)).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), counts)
    inside = ranges(np.zeros(len(sizes), np.int64), counts) * STEP
    inside = np.minimum(inside, np.maximum(sizes[owner] - SECTION, 0))
    at = inside[:, None] + np.arange(SECTION)
    valid = at < sizes[owner][:, None]
    found = np.zeros(at.shape, np.int16)
    found[valid] = data[(at + bounds[:-1][owner][:, None])[valid]].astype(np.int16) + 1
    return found, counts


def _windows(embedding: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Every filter position of the sections as one row of WIDTH * CHANNELS numbers."""
    seen = embedding[rows]
    view = np.lib.stride_tricks.sliding_window_view(seen.reshape(len(rows), -1), WIDTH * CHANNELS, axis=1)
    return np.ascontiguousarray(view[:, :: HOP * CHANNELS])


def _pooled(model: dict, rows: np.ndarray) -> np.ndarray:
    """Strongest response of every filter in each section."""
    found = np.empty((len(rows), FILTERS), np.float32)
    for i in range(0, len(rows), CHUNK):
        windows = _windows(model["embedding"], rows[i : i + CHUNK])
        found[i : i + CHUNK] = (windows @ model["filters"]).max(axis=1)
    return np.maximum(found + model["bias"], 0)


def _combined(pooled: np.ndarray, counts: np.ndarray) -> np.ndarray:
    first = np.cumsum(counts) - counts
    mean = np.add.reduceat(pooled, first) / counts[:, None]
    return np.concatenate([mean, np.maximum.reduceat(pooled, first)], axis=1).astype(np.float32)


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -40, 40)))


def fit_network(sample: pd.DataFrame, steps: int = 1500, batch: int = 32, rate: float = 0.01, seed: int = 7) -> dict:
    """Fit the network on rows of text, label and weight with Adam.

    With no rows, or rows of one class only, the model gives every document the
    share of label 1 (one half without rows).
    """
    rng = np.random.default_rng(seed)
    label = sample["label"].to_numpy(np.float32)
    weight = sample["weight"].to_numpy(np.float64)
    share = float((label * weight).sum() / weight.sum()) if len(label) else 0.5
    start = float(np.log(np.clip(share, 1e-3, 1 - 1e-3) / np.clip(1 - share, 1e-3, 1 - 1e-3)))
    model = {
        "embedding": rng.normal(0, 0.5, (257, CHANNELS)).astype(np.float32),
        "filters": rng.normal(0, 1 / np.sqrt(WIDTH * CHANNELS), (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
        "bias": np.zeros(FILTERS, np.float32),
        "out": np.zeros(2 * FILTERS, np.float32),
        "start": np.full(1, start, np.float32),
    }
    model["embedding"][0] = 0
    if len(np.unique(label)) < 2:
        return model
    data, bounds = text_bytes(pa.array(sample["text"], pa.large_string()))
    classes = [np.flatnonzero(label == c) for c in (0, 1)]
    # Batches hold as many documents of either class; the offset puts the true shares back.
    model["start"][:] = 0
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    for step in range(1, steps + 1):
        docs = np.concatenate([rng.choice(c, batch // 2) for c in classes])
        own, counts = _documents(*_excerpts(rng, bounds, docs, label[docs] == 1), data)
        grads = _gradients(model, own, counts, label[docs])
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            m, v = moment[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            model[k] -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        model["embedding"][0] = 0
    model["start"] += np.float32(start)
    return model


def _excerpts(
    rng: np.random.Generator, bounds: np.ndarray, docs: np.ndarray, good: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the documents, a quarter of the good ones cut to a short passage anywhere in them.

    A few words of prose make few filters respond; without such passages the
    network would take short texts for repetition.
    """
    starts, sizes = bounds[docs], bounds[docs + 1] - bounds[docs]
    short = np.minimum(sizes, rng.integers(10, SECTION, len(docs)))
    cut = good & (rng.random(len(docs)) < 0.25)
    starts = starts + np.where(cut, (rng.random(len(docs)) * (sizes - short + 1)).astype(np.int64), 0)
    return starts, np.where(cut, short, sizes)


def _documents(starts: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return sections(data[ranges(starts, sizes)], np.concatenate([[0], np.cumsum(sizes)]))


def _gradients(model: dict, rows: np.ndarray, counts: np.ndarray, label: np.ndarray) -> dict:
    """Gradients of the mean log loss; only the strongest position of each filter and section takes part."""
    best = np.empty((len(rows), FILTERS), np.int64)
    peak = np.empty((len(rows), FILTERS), np.float32)
    for i in range(0, len(rows), CHUNK):
        response = _windows(model["embedding"], rows[i : i + CHUNK]) @ model["filters"]
        best[i : i + CHUNK] = response.argmax(axis=1)
        peak[i : i + CHUNK] = response.max(axis=1)
    pooled = np.maximum(peak + model["bias"], 0)
    combined = _combined(pooled, counts)
    error = ((_probability(combined @ model["out"] + model["start"]) - label) / len(label)).astype(np.float32)
    owner = np.repeat(np.arange(len(counts)), counts)
    to_mean, to_max = error[:, None] * model["out"][:FILTERS], error[:, None] * model["out"][FILTERS:]
    top = pooled == combined[owner, FILTERS:]
    slope = (to_mean / counts[:, None])[owner] + to_max[owner] * top
    slope = np.where(pooled > 0, slope, 0).astype(np.float32)
    at = best[:, :, None] * HOP + np.arange(WIDTH)
    seen = rows[np.arange(len(rows))[:, None, None], at]  # section, filter, byte
    inputs = model["embedding"][seen].reshape(len(rows), FILTERS, -1)
    back = (slope[:, :, None] * model["filters"].T[None]).reshape(-1, CHANNELS)
    where = seen.reshape(-1)
    embedding = np.stack([np.bincount(where, back[:, c], minlength=257) for c in range(CHANNELS)], axis=1)
    return {
        "embedding": embedding.astype(np.float32),
        "filters": np.einsum("sf,sfk->kf", slope, inputs, optimize=True),
        "bias": slope.sum(axis=0),
        "out": combined.T @ error + 1e-4 * model["out"],
        "start": error.sum(keepdims=True),
    }


def network_scores(model: dict, texts: pa.Array) -> np.ndarray:
    """Probability of label 1 for every whole text; null counts as the empty text."""
    if len(texts) == 0:
        return np.zeros(0)
    data, bounds = text_bytes(texts)
    scores = np.empty(len(texts))
    # Documents are taken in runs of about a megabyte, as sections take several times the room of their bytes.
    cuts = np.unique(np.searchsorted(bounds[1:], np.arange(0, bounds[-1] + 1, 1 << 20), side="left"))
    cuts = np.unique(np.concatenate([[0], cuts, [len(texts)]]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        rows, counts = sections(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
        scores[a:b] = _probability(_combined(_pooled(model, rows), counts) @ model["out"] + model["start"])
    return scores


def fit_quality(
    documents: DataFrame, labels: DataFrame, eligible: Column | None = None, per_class: int = PER_CLASS
) -> dict:
    """Fit the network on labelled documents; ``eligible`` picks the label rows to learn from."""
    return fit_in_task(labelled_sample(documents, labels, "quality", per_class, eligible), fit_network)


def score_quality(documents: DataFrame, model: dict, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The carried columns and ``score``, the probability that a document is good.

    Null texts are scored as empty ones, repeated rows each get their score, an
    empty table gives no rows, and other columns do not matter. A carried
    column named score is replaced.
    """
    return with_scores(documents, lambda texts: network_scores(model, texts), carry)


def keep_good(documents: DataFrame, model: dict, at_least: float = KEEP_FROM) -> DataFrame:
    """The documents, with all their columns, whose score is at least ``at_least``.

    Where the model had no labels of both classes to learn from, all documents stay.
    """
    if model["classes"] < 2:
        return documents
    return with_scores(documents, lambda texts: network_scores(model, texts), documents.columns, at_least=at_least)
