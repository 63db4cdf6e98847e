"""Document scores from a masked language model: how well each word follows from the words around it.

Words, lower-cased, fall into hashed buckets, and buckets into classes of about
equal total frequency. A small network reads the classes of the words on both
sides of a masked word and predicts its class; within a class, a word is as
likely as its bucket's share of the class. Both parts come from the whole
corpus: bucket counts from every word, and the network from masked positions
in every document. Each task trains its own copy from the same start on its
documents, and the copies are averaged after every round.

A document's score is the sum, over all its words, of the conditional
log-probability given the other words in the window (its pseudo-likelihood).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkin_analytics.llm.batches import distinct_words, text_bytes, text_slices

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
CLASSES = 128
EDGE = CLASSES  # stands for places before and after the text
SIDE = 3  # words seen on either side
HIDDEN = 32
ROUNDS = 2
MASKED = 0.1  # share of positions masked in a round
BATCH = 256
RATE = 0.1
RUN = 1 << 14  # positions scored at once

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and the n + 1 offsets of the texts in them."""
    bounds, codes, words = distinct_words(texts)
    if len(words) == 0:
        return np.zeros(0, np.int64), bounds
    data, at = text_bytes(pc.utf8_lower(words))
    place = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(place.max(initial=0)), _MIX)]), dtype=np.uint64)
    hashed = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], at[:-1])
    hashed = (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)[codes], bounds


def bucket_counts(documents: DataFrame) -> np.ndarray:
    """How often words of each bucket occur in all documents; at most BUCKETS rows reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                counts += np.bincount(word_buckets(part.column("text"))[0], minlength=BUCKETS)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], ["bucket", "n"])

    counted = documents.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's class, and its log share of the class.

    Buckets go from the most to the least frequent into classes that each take
    an equal share of what is left, so frequent words have classes to themselves.
    """
    order = np.argsort(-counts, kind="stable")
    classes = np.empty(BUCKETS, np.int64)
    left, current, held = int(counts.sum()), 0, 0
    target = left / CLASSES
    for place, n in enumerate(counts[order].tolist()):
        if held and current < CLASSES - 1 and held + n / 2 > target:
            left -= held
            current, held = current + 1, 0
            target = left / (CLASSES - current)
        if n == 0:
            classes[order[place:]] = CLASSES - 1
            break
        classes[order[place]] = current
        held += n
    smoothed = np.maximum(counts, 1).astype(np.float64)
    totals = np.bincount(classes, smoothed, minlength=CLASSES)
    return classes, np.log(smoothed / totals[classes])


def new_network(class_counts: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """A network that starts out predicting each class by its frequency."""
    rng = np.random.default_rng(seed)
    share = (class_counts + 1) / (class_counts + 1).sum()
    return {
        "window": rng.normal(0, 0.1, (2 * SIDE, CLASSES + 1, HIDDEN)).astype(np.float32),
        "hidden": np.zeros(HIDDEN, np.float32),
        "out": rng.normal(0, 0.1, (HIDDEN, CLASSES)).astype(np.float32),
        "start": np.log(share).astype(np.float32),
    }


def _padded(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all texts with SIDE edges around each text, and the place of every word among them."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = np.arange(len(classes)) + SIDE * (text + 1)
    padded = np.full(len(classes) + SIDE * len(bounds), EDGE)
    padded[places] = classes
    return padded, places


def _predict(network: dict, padded: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes in each window, hidden layer, and log-probabilities of all classes up to their shared constant."""
    around = [d for d in range(-SIDE, SIDE + 1) if d]
    seen = padded[places[:, None] + around]
    total = network["hidden"] + network["window"][0][seen[:, 0]]
    for i in range(1, 2 * SIDE):
        total += network["window"][i][seen[:, i]]
    hidden = np.tanh(total)
    return seen, hidden, hidden @ network["out"] + network["start"]


def train(network: dict, padded: np.ndarray, places: np.ndarray) -> None:
    """Stochastic gradient steps on the words at the given places."""
    for i in range(0, len(places), BATCH):
        own = places[i : i + BATCH]
        seen, hidden, logits = _predict(network, padded, own)
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(own)), padded[own]] -= 1
        back = (error @ network["out"].T) * (1 - hidden**2) * np.float32(RATE / 16)
        error *= np.float32(RATE / len(own))
        network["out"] -= hidden.T @ error
        network["start"] -= error.sum(axis=0)
        network["hidden"] -= back.mean(axis=0)
        for side in range(2 * SIDE):
            np.subtract.at(network["window"][side], seen[:, side], back)


def train_round(documents: DataFrame, network: dict, classes: np.ndarray, number: int) -> dict:
    """One round of training on masked positions of every document, averaged over tasks by their words."""
    names, shapes = list(network), [network[n].shape for n in network]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words = {n: v.copy() for n, v in network.items()}, 0
        for batch in batches:
            for part in text_slices(batch):
                buckets, bounds = word_buckets(part.column("text"))
                padded, places = _padded(classes[buckets], bounds)
                rng = np.random.default_rng([number, len(places)])
                masked = places[rng.random(len(places)) < MASKED]
                train(own, padded, rng.permutation(masked))
                words += len(masked)
        if words:
            flat = np.concatenate([own[n].ravel() for n in names]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * words), pa.array(np.full(len(flat), words))], ["place", "total", "words"]
            )

    trained = documents.select("text").mapInArrow(run, "place long, total double, words long")
    mean = trained.groupBy("place").agg((F.sum("total") / F.sum("words")).alias("value")).toArrow()
    if mean.num_rows == 0:
        return network
    flat = np.empty(mean.num_rows, np.float32)
    flat[mean.column("place").to_numpy()] = mean.column("value").to_numpy()
    parts = np.split(flat, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
    return {n: p.reshape(s) for n, p, s in zip(names, parts, shapes)}


def fit_language_model(documents: DataFrame) -> dict:
    """Counts, classes and network from all documents."""
    counts = bucket_counts(documents)
    classes, within = bucket_classes(counts)
    network = new_network(np.bincount(classes, counts, minlength=CLASSES))
    for number in range(ROUNDS):
        network = train_round(documents, network, classes, number)
    return {"classes": classes.astype(np.int16), "within": within.astype(np.float32), "network": network}


def pseudo_likelihoods(model: dict, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and summed conditional log-probability of every text."""
    buckets, bounds = word_buckets(texts)
    padded, places = _padded(model["classes"][buckets].astype(np.int64), bounds)
    logs = model["within"][buckets].astype(np.float64)
    for i in range(0, len(places), RUN):
        own = places[i : i + RUN]
        _, _, logits = _predict(model["network"], padded, own)
        logits -= logits.max(axis=1, keepdims=True)
        picked = logits[np.arange(len(own)), padded[own]]
        logs[i : i + RUN] += picked - np.log(np.exp(logits, out=logits).sum(axis=1))
    sums = np.concatenate([[0], np.cumsum(logs)])
    return np.diff(bounds), sums[bounds[1:]] - sums[bounds[:-1]]


def score_likelihood(documents: DataFrame, model: dict) -> DataFrame:
    """doc_id, n_words, log_likelihood, and mean_log_likelihood for each word, of every whole document.

    A text without words, or null, has likelihood 0 and a null mean. Repeated
    rows each get their score, an empty table gives no rows, and other columns
    do not matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, total = pseudo_likelihoods(model, part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words), pa.array(total)], ["doc_id", "n_words", "log_likelihood"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
