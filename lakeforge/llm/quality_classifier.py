"""A quality classifier on random-indexing word vectors.

Every word owns a sparse random index vector; a word's vector is the sum of the
index vectors of its neighbours in the whole corpus.  A document is the pooled
vectors of its words, and a two-layer network scores it.  The network's
probabilities are calibrated with a temperature on labelled documents that it
wasn't trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeforge.llm.common import GOLDEN, hashed_words, materialize, mix, text_chunks, whole_texts

#: Words share this many vectors by hash; all vectors together take 2 MB.
WORDS, DIMENSIONS = 1 << 14, 32
_NONZERO, _REACH = 2, 2
#: At most so many labelled documents train the network, drawn by hash.
MAX_TRAINING = 20_000
GOOD_FROM = 0.3
#: Kinds of bytes: white space, letters (with all non-ASCII), digits, other characters.
_KINDS = np.array([0 if c in b" \t\n\r\x0b\x0c" else 1 if c > 127 or chr(c).isalpha() else 2 if chr(c).isdigit() else 3 for c in range(256)], np.int8)


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = hashed_words(texts, _KINDS)
    return (hashes % np.uint64(WORDS)).astype(np.int64), counts


@cache
def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of each word's nonzero index values."""
    draws = mix(np.arange(1, WORDS * _NONZERO + 1, dtype=np.uint64) * GOLDEN).reshape(WORDS, _NONZERO)
    return (draws % np.uint64(DIMENSIONS)).astype(np.int64), np.where(draws >> np.uint64(63), 1.0, -1.0)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    total = np.zeros(WORDS * DIMENSIONS)
    for _, texts in text_chunks(batches):
        words, counts = _words(texts)
        text = np.repeat(np.arange(len(texts)), counts)
        for reach in range(1, _REACH + 1):
            near = text[reach:] == text[:-reach]
            left, right = words[:-reach][near], words[reach:][near]
            for word, other in ((left, right), (right, left)):
                for k in range(_NONZERO):
                    total += np.bincount(word * DIMENSIONS + places[other, k], signs[other, k], len(total))
    rows = total.reshape(WORDS, DIMENSIONS)
    used = np.flatnonzero(rows.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(rows[used, d]) for d in range(DIMENSIONS))], ["word", *_DIMS])


_DIMS = [f"d{i}" for i in range(DIMENSIONS)]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector of length 1 for each word number, from all documents.

    Each task adds up its own documents and Spark adds the tasks' rows, so what
    reaches the driver has a fixed size.
    """
    sums = whole_texts(docs).mapInArrow(_neighbours, ", ".join(["word long", *(f"{d} double" for d in _DIMS)]))
    rows = sums.groupBy("word").agg(*(F.sum(d).alias(d) for d in _DIMS)).toPandas()
    vectors = np.zeros((WORDS, DIMENSIONS), np.float32)
    vectors[rows["word"].to_numpy(int)] = rows[_DIMS].to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pooled(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors = shared.value
    for ids, texts in text_chunks(batches):
        words, counts = _words(texts)
        some = np.flatnonzero(counts)
        out = np.zeros((len(texts), 2 * DIMENSIONS + 2), np.float32)
        text = np.repeat(np.arange(len(texts)), counts)
        different = np.unique(text * WORDS + words)
        n_different = np.bincount(different // WORDS, minlength=len(texts))
        for part, (rows, n) in enumerate(((words, counts), (different % WORDS, n_different))):
            if len(some):
                sums = np.add.reduceat(vectors[rows], np.cumsum(n[some]) - n[some], axis=0)
                out[some, part * DIMENSIONS:(part + 1) * DIMENSIONS] = sums / n[some, None]
        out[:, -2], out[:, -1] = np.log1p(counts) / 10, n_different / np.maximum(counts, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * out.shape[1], out.ravel())], ["doc_id", "features"])


def pooled_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``features``: means over all words and over the different ones, length and variety."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    return whole_texts(docs).mapInArrow(lambda batches: _pooled(shared, batches), "doc_id long, features array<float>")


@dataclass
class Network:
    """Standardised inputs, one hidden layer, one output, and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, seed: int = 0) -> Network:
    """Fit a network by Adam on four fifths of the rows, and its temperature on the rest.

    Without rows of both labels every score is the share of label 1 (one half without any).
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    fit, rest = order[len(order) // 5:], order[:len(order) // 5]
    width = x.shape[1] if x.ndim == 2 else 2 * DIMENSIONS + 2
    if len(np.unique(y[fit])) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log([share / (1 - share)])])
    weights = [rng.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    net = Network(x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-6, weights)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    inputs, labels = (x - net.mean) / net.scale, y
    for step in range(1, steps + 1):
        rows = rng.choice(fit, 256)
        layer = np.tanh(inputs[rows] @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(layer @ weights[2] + weights[3][0], -30, 30))) - labels[rows]) / len(rows)
        back = np.outer(error, weights[2]) * (1 - layer**2)
        for w, g, m, v in zip(weights, (inputs[rows].T @ back, back.sum(axis=0), layer.T @ error, error.sum(keepdims=True)), first, second):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g**2 - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(rest):
        logits, tried = net.logits(x[rest]), np.geomspace(0.25, 8, 40)
        net.temperature = float(min(tried, key=lambda t: np.logaddexp(0, np.where(y[rest] == 1, -1, 1) * logits / t).mean()))
    return net


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    ``labels`` has ``quality`` (1 good, 0 bad) by doc_id.  Documents with
    crc32(doc_id as text) divisible by 5 are held out: their labels are never
    used.  ``predicted`` is 1 from a score of 0.3.  Texts that are null or empty
    are scored as documents without words.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    features = materialize(pooled_vectors(docs, word_vectors(docs)), "features")
    known = labels.where(~held_out & F.col("quality").isNotNull()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    # Of the hashes' range, a tenth more than the wanted share; so tasks don't each send as many rows as are wanted in all.
    share = min(1.0, 1.1 * MAX_TRAINING / max(known.count(), 1))
    likely = known.where(F.xxhash64("doc_id") <= int(share * 2**64) - 2**63 - 1)
    sample = likely.join(features, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING).toPandas()
    net = train(np.array(sample["features"].tolist(), np.float64), sample["quality"].to_numpy(float))

    @pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(net.score(np.stack(x)) if len(x) else [], dtype="float64")

    scored = features.select("doc_id", held_out.alias("held_out"), score("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
