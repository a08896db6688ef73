"""Document quality from random-indexing word vectors and a small network."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.labels import held_out, training_sample
from clicklens.llm.text import mix, split_words
from clicklens.plans.workspace import materialize

SLOTS = 1 << 14  # words share this many vectors by hash, so the model's size is fixed
DIMENSIONS = 32
NON_ZERO = 4
WINDOW = 2
MERGE_WIDTH = 16
TRAINING_ROWS = 20_000
THRESHOLD = 0.3


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero components of each slot's index vector."""
    seeds = mix(np.arange(SLOTS * NON_ZERO, dtype=np.uint64), 41).reshape(NON_ZERO, SLOTS)
    return (seeds % np.uint64(DIMENSIONS)).astype(np.int64), np.where(seeds >> np.uint64(63), 1.0, -1.0)


def _slots(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for words in split_words(texts, split_symbols=True):
        yield words.first_row, words.n_rows, (words.hashes % np.uint64(SLOTS)).astype(np.int64), words.rows


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's sum of the index vectors of its neighbours, over a partition."""
    place, sign = index_vectors()
    total = np.zeros(SLOTS * DIMENSIONS)
    for batch in batches:
        for _, _, slot, row in _slots(batch.column(0)):
            for distance in range(1, WINDOW + 1):
                near = row[distance:] == row[:-distance]
                left, right = slot[:-distance][near], slot[distance:][near]
                word, context = np.append(left, right), np.append(right, left)
                for where, value in zip(place, sign):
                    total += np.bincount(word * DIMENSIONS + where[context], value[context], len(total))
    run = TaskContext.get().partitionId()
    yield pa.record_batch([pa.array([run], pa.int32()), pa.array([total.astype("<f4").tobytes()])], names=["run", "sums"])


def _add_sums(runs: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x, "<f4").astype(np.float64) for x in runs["sums"].to_pylist())
    run = runs["run"][0].as_py() // MERGE_WIDTH
    return pa.table({"run": pa.array([run], pa.int32()), "sums": pa.array([total.astype("<f4").tobytes()])})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit word vectors (slots x dimensions) learned from every ``text``.

    A word's vector is the sum of the sparse random index vectors of the words
    next to it.  Partitions add up their own text; the sums, of a fixed size of
    2 MB, are then added a few at a time.
    """
    sums = materialize(texts.select("text").mapInArrow(_context_sums, "run int, sums binary"))
    last = sums.agg(F.max("run")).first()[0] or 0
    while last > 0:
        sums = sums.groupBy(F.expr(f"run div {MERGE_WIDTH}")).applyInArrow(_add_sums, "run int, sums binary")
        last //= MERGE_WIDTH
    found = sums.first()
    if found is None:
        return np.zeros((SLOTS, DIMENSIONS), np.float32)
    vectors = np.frombuffer(found.sums, "<f4").reshape(SLOTS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pooled(vectors: np.ndarray):
    """Per document: the mean word vector, the mean change from a word to the
    next (small in texts that repeat themselves), and the log of the length."""

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, slot, row in _slots(batch.column(1)):
                out = np.zeros((n, 2 * DIMENSIONS + 1), np.float32)
                if len(slot):
                    count = np.bincount(row, minlength=n)
                    present = np.flatnonzero(count)
                    starts = np.searchsorted(row, present)
                    found = vectors[slot]
                    change = np.abs(np.diff(found, axis=0, append=found[-1:]))
                    change[np.append(starts[1:], len(row)) - 1] = 0
                    out[present, :DIMENSIONS] = np.add.reduceat(found, starts)
                    out[present, DIMENSIONS:-1] = np.add.reduceat(change, starts)
                    out[present] /= count[present, None]
                    out[:, -1] = np.log1p(count)
                features = [x.tobytes() for x in out]
                yield pa.record_batch([batch.column(0).slice(first, n), pa.array(features, pa.binary())], names=["doc_id", "features"])

    return pool


class Network(NamedTuple):
    """A network with one hidden layer and a temperature for its logits."""

    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.center) / self.scale, -10, 10)
        return np.maximum(x @ self.hidden + self.hidden_bias, 0) @ self.output + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def train_network(features: np.ndarray, labels: np.ndarray, width: int = 32, epochs: int = 60) -> Network:
    """Fit the network with Adam; a fifth of the rows sets the temperature by
    which the logits are divided, so that the probabilities are calibrated."""
    rng = np.random.default_rng(0)
    order = rng.permutation(len(labels))
    features, labels = features[order].astype(np.float64), labels[order].astype(np.float64)
    cut = max(1, len(labels) * 4 // 5)
    center, scale = features[:cut].mean(axis=0), features[:cut].std(axis=0) + 1e-6
    x, y = np.clip((features[:cut] - center) / scale, -10, 10), labels[:cut]
    parts = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], width)), np.zeros(width), rng.normal(0, 0.1, width), np.zeros(1)]
    mean, square, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(epochs):
        mixed = rng.permutation(cut)
        for at in range(0, cut, 256):
            rows = mixed[at : at + 256]
            inner = x[rows] @ parts[0] + parts[1]
            active = np.maximum(inner, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ parts[2] + parts[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, parts[2]) * (inner > 0)
            slopes = [x[rows].T @ back + 1e-4 * parts[0], back.sum(axis=0), active.T @ error + 1e-4 * parts[2], error.sum(keepdims=True)]
            step += 1
            for k, slope in enumerate(slopes):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                parts[k] = parts[k] - 0.003 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    network = Network(center, scale, *parts[:3], float(parts[3][0]), 1.0)
    if cut < len(labels):
        logits = network.logits(features[cut:])
        choices = np.geomspace(0.25, 8, 60)
        network = network._replace(temperature=float(min(choices, key=lambda t: _log_loss(logits / t, labels[cut:]))))
    return network


def _scored(network: Network):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(len(batch), -1)
            yield pa.record_batch([batch.column(0), pa.array(network.probabilities(rows))], names=["doc_id", "score"])

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The probability that each of ``docs`` (``doc_id``, ``text``) is of good quality.

    Word vectors come from all texts.  The network learns ``labels.quality`` from
    at most ``training_rows`` labelled documents outside the held-out fifth, and
    sees nothing but the text.  Returns ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``threshold`` on).  Null and empty texts are scored as
    texts without words.  Without any usable label every score is 0.5.
    """
    pooled = materialize(docs.select("doc_id", "text").mapInArrow(_pooled(word_vectors(docs)), "doc_id long, features binary"))
    known = pooled.join(training_sample(labels, "quality", training_rows), "doc_id").select("features", "label").toPandas()
    if len(known):
        features = np.frombuffer(b"".join(known["features"].map(bytes)), np.float32).reshape(len(known), -1)
        network = train_network(features, known["label"].to_numpy())
        scored = pooled.mapInArrow(_scored(network), "doc_id long, score double")
    else:
        scored = pooled.select("doc_id", F.lit(0.5).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
