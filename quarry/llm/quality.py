"""Text quality from random-indexing word vectors and a small calibrated network.

Every word has a fixed sparse random vector. Its word vector is the sum of the
random vectors of the words around it, over all occurrences in the corpus, so
words used alike get like vectors. Words share ``BUCKETS`` rows by hash, which
bounds the table whatever the vocabulary. A document is pooled into the weighted
mean of its word vectors and the extremes of that mean over its passages; a
network with one hidden layer turns the pool into the probability of good
quality, and a temperature fitted on texts it has not seen calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import bounded_sample
from quarry.llm.words import batches, word_hashes
from quarry.session import ship_package

BUCKETS = 1 << 14
DIMENSIONS = 32
#: Words to either side that count as the surroundings of a word.
REACH = 2
#: Tables of sums that one task adds up.
TOGETHER = 32
#: Words in a passage.
PASSAGE = 64


def vector_rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def random_vectors(seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs of each row's random vector; all its other places are 0."""
    draw = np.random.default_rng(seed)
    return draw.integers(0, DIMENSIONS, (BUCKETS, 2)), draw.choice([-1.0, 1.0], (BUCKETS, 2))


def surroundings(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sums of one task as a single row: random vectors around each word row, and its count in the last column."""
    places, signs = random_vectors()
    sums = np.zeros((BUCKETS, DIMENSIONS + 1))

    def add(rows: np.ndarray) -> None:
        sums[:, DIMENSIONS] += np.bincount(rows, minlength=BUCKETS)
        for away in range(1, REACH + 1):
            for one, other in ((rows[away:], rows[:-away]), (rows[:-away], rows[away:])):
                for n in range(2):
                    cells = one * DIMENSIONS + places[other, n]
                    sums[:, :DIMENSIONS] += np.bincount(cells, signs[other, n], BUCKETS * DIMENSIONS).reshape(
                        BUCKETS, DIMENSIONS)

    gathered, size = [], 0
    for frame in texts:
        for data, _ in batches(frame["text"]):
            gathered.append(vector_rows(word_hashes(data)[0]))
            size += len(gathered[-1])
            if size > 1_000_000:
                add(np.concatenate(gathered))
                gathered, size = [], 0
    if size:
        add(np.concatenate(gathered))
    yield pd.DataFrame({"sums": [sums.astype(np.float32).tobytes()]})


def add_up(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One table with the sums of all tables of a task."""
    total = np.zeros(BUCKETS * (DIMENSIONS + 1), np.float32)
    for frame in tables:
        for table in frame["sums"]:
            total += np.frombuffer(table, np.float32)
    yield pd.DataFrame({"sums": [total.tobytes()]})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors from all of ``docs(text)``, scaled so that frequent words weigh less.

    Every task makes one table of fixed size. ``TOGETHER`` of them at a time are added
    up on the executors, until one is left for the driver.
    """
    ship_package(docs.sparkSession)
    sums = docs.select("text").mapInPandas(surroundings, "sums binary")
    left = docs.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // TOGETHER)
        sums = sums.repartition(left).mapInPandas(add_up, "sums binary")
    total = np.zeros((BUCKETS, DIMENSIONS + 1), np.float32)
    for row in sums.collect():
        total += np.frombuffer(row["sums"], np.float32).reshape(total.shape)
    around, counts = total[:, :DIMENSIONS], total[:, DIMENSIONS]
    length = np.linalg.norm(around, axis=1, keepdims=True)
    places, signs = random_vectors()
    own = np.zeros_like(around)
    np.add.at(own, (np.arange(BUCKETS)[:, None], places), signs)
    weight = 1e-3 / (1e-3 + counts / max(1.0, counts.sum()))
    vectors = around / np.maximum(length, 1e-9) + own / 2
    return np.column_stack([vectors * weight[:, None], weight]).astype(np.float32)


def pool(texts: Iterable[str | None], vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean of its word vectors, the lowest and highest mean of its passages, how often
    neighbouring words share a vector, and the logarithm of the number of words. A text without words has zeros."""
    pooled = []
    for data, offsets in batches(texts):
        hashes, places = word_hashes(data)
        rows = vector_rows(hashes)
        first = np.searchsorted(places, offsets)
        counts = np.diff(np.append(first, len(rows)))
        pooled.append(np.zeros((len(offsets), 3 * DIMENSIONS + 2), np.float32))
        full = counts > 0
        first, counts = first[full], counts[full]
        if not len(first):
            continue
        passages = np.maximum(1, counts // PASSAGE)  # the last one takes what is left over
        start = np.cumsum(passages) - passages
        within = np.arange(passages.sum()) - np.repeat(start, passages)
        sums = np.add.reduceat(vectors[rows], np.repeat(first, passages) + within * PASSAGE, axis=0)
        means = sums[:, :-1] / sums[:, -1:]
        whole = np.add.reduceat(sums, start, axis=0)
        again = np.append(rows[1:] == rows[:-1], False).astype(float)
        pooled[-1][full] = np.column_stack([
            whole[:, :-1] / whole[:, -1:], np.minimum.reduceat(means, start), np.maximum.reduceat(means, start),
            np.add.reduceat(again, first) / counts, np.log1p(counts) / 10])
    return np.concatenate(pooled) if pooled else np.zeros((0, 3 * DIMENSIONS + 2), np.float32)


@dataclass
class QualityModel:
    """Word vectors, and the layers and temperature of the network."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        centre, spread, w1, b1, w2, b2 = self.layers
        return np.maximum((pooled - centre) / spread @ w1 + b1, 0) @ w2 + b2

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def fit(vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 1500,
        batch: int = 256, rate: float = 3e-3, seed: int = 0) -> QualityModel:
    """Train on four fifths of the rows with Adam, then choose the temperature that fits the last fifth best."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    width = pooled.shape[1]
    layers = [pooled.mean(axis=0), pooled.std(axis=0) + 1e-3,
              draw.standard_normal((width, hidden)) * (2 / width) ** 0.5, np.zeros(hidden),
              draw.standard_normal(hidden) * hidden ** -0.5, np.zeros(1)]
    model = QualityModel(vectors, layers)
    mean, square = [np.zeros_like(p) for p in layers[2:]], [np.zeros_like(p) for p in layers[2:]]
    for step in range(1, steps + 1):
        rows = draw.choice(used, min(batch, len(used)))
        x = (pooled[rows] - layers[0]) / layers[1]
        inner = np.maximum(x @ layers[2] + layers[3], 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ layers[4] + layers[5], -30, 30))) - labels[rows]) / len(rows)
        back = np.outer(error, layers[4]) * (inner > 0)
        grads = [x.T @ back + 1e-4 * layers[2], back.sum(axis=0), inner.T @ error, np.array([error.sum()])]
        for n, g in enumerate(grads):
            mean[n] = 0.9 * mean[n] + 0.1 * g
            square[n] = 0.99 * square[n] + 0.01 * g * g
            layers[n + 2] -= rate * (mean[n] / (1 - 0.9 ** step)) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-8)
    if len(held):
        logits, truth = model.logits(pooled[held]), 2 * labels[held] - 1
        choices = np.geomspace(0.25, 8, 60)
        model.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -truth * logits / t).mean()))
    return model


def train(docs: DataFrame, labelled: DataFrame, max_texts: int = 20_000, seed: int = 0,
          draw: str | None = None) -> QualityModel:
    """A model with word vectors from all of ``docs(text)``, trained on ``labelled(text, quality)``.

    It learns from ``max_texts`` labelled texts at most, chosen by a seeded hash;
    only their pooled vectors reach the driver. Rows without a label are passed
    over; equal texts with different labels count as the lower one. Without labelled rows
    every text scores 0.5. ``draw`` is a column of ``labelled`` as in ``bounded_sample``.
    """
    vectors = word_vectors(docs)
    known = labelled.where("quality is not null and text is not null").select("quality", "text", *([draw] if draw else []))
    rows = bounded_sample(known, max_texts, seed, draw).select(F.xxhash64("text").alias("place"), "quality",
                                                               pooled_column("text", vectors).alias("pooled")).toPandas()
    # The order of arrival must not matter: batches are drawn by position.
    rows = rows.sort_values("place")
    if rows.empty:
        width = 3 * DIMENSIONS + 2
        return QualityModel(vectors, [np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1),
                                      np.zeros(1)])
    return fit(vectors, np.stack(rows["pooled"].to_numpy()), rows["quality"].to_numpy(float), seed=seed)


def pooled_column(text: str | Column, vectors: np.ndarray) -> Column:
    """The pooled word vectors of a text column, as an array."""

    @F.pandas_udf("array<float>")
    def pooled(texts: pd.Series) -> pd.Series:
        return pd.Series(list(pool(texts, vectors)))

    return pooled(text)


def quality_column(text: str | Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality. The whole text is read; null and empty texts are scored alike."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(pool(texts, model.vectors)).astype(float))

    return score(text)
