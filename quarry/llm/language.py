"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` UTF-8 bytes. Every byte has a short
vector; filters several bytes wide slide over them, the strongest answer of each
filter in a window is kept, and a softmax layer turns these into languages. The
windows of a text vote with their log-probabilities. The network is trained in
numpy on windows drawn from anywhere in labelled texts, and applied to Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import sample_each
from quarry.session import ship_package

WINDOW = 256
#: Filters of each width.
FILTERS = {2: 16, 3: 16, 4: 16}
WIDEST = max(FILTERS)
EMBEDDING = 8
#: Bytes that go through the filters at once.
BLOCK = WINDOW * 16
#: Returned for texts without a letter.
UNKNOWN = "und"
#: Windows that the network learns from, or one of each text if there are more texts.
LEARNED = 50_000


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of ``WINDOW`` bytes, and the row each text starts at.

    Zeros fill up the last row of a text, at least as many as a filter is wide.
    """
    counts = np.array([(len(t) + WIDEST) // WINDOW + 1 for t in texts])
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    rows = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    for text, start in zip(texts, starts.tolist(), strict=True):
        rows[start * WINDOW:start * WINDOW + len(text)] = np.frombuffer(text, np.uint8)
    return rows.reshape(-1, WINDOW), starts


class ByteNetwork:
    """Byte vectors, filters of several widths, max pooling and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        draw = np.random.default_rng(seed)
        width = np.repeat(list(FILTERS), list(FILTERS.values()))
        #: A filter as wide as the widest, with zeros beyond its own width: (filters, WIDEST, EMBEDDING).
        self.reach = (np.arange(WIDEST) < width[:, None]).astype(np.float32)[:, :, None]
        scale = (width[:, None, None] * EMBEDDING) ** -0.5
        self.languages = languages
        self.weights = {
            "bytes": draw.standard_normal((256, EMBEDDING)) * 0.5,
            "filters": draw.standard_normal((len(width), WIDEST, EMBEDDING)) * scale * self.reach,
            "out": draw.standard_normal((len(width), len(languages))) * 0.1,
            "bias": np.zeros(len(languages)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.weights["bytes"][0] = 0

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """What each filter answers at each byte: (filters, windows, WINDOW)."""
        vectors = self.weights["bytes"].T[:, np.append(rows.ravel(), np.zeros(WIDEST, np.uint8))]
        spread = np.concatenate([vectors[:, k:k + rows.size] for k in range(WIDEST)])
        filters = self.weights["filters"]
        return (filters.reshape(len(filters), -1) @ spread).reshape(len(filters), len(rows), WINDOW)

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def read(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each language for each text, from all of its windows."""
        rows, starts = windows(texts)
        step = BLOCK // WINDOW
        found = np.concatenate([self.log_probabilities(self.answers(rows[at:at + step]).max(axis=2).T)
                                for at in range(0, len(rows), step)])
        counts = np.diff(np.append(starts, len(rows)))[:, None]
        mean = np.add.reduceat(found, starts) / counts
        likely = np.exp(mean - mean.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of the windows; only the strongest answers pass it on."""
        answers = self.answers(rows)
        at = answers.argmax(axis=2)
        pooled = np.take_along_axis(answers, at[:, :, None], 2)[:, :, 0].T
        error = np.exp(self.log_probabilities(pooled))
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = ((error @ self.weights["out"].T) * (pooled > 0)).T
        flat = np.append(rows.ravel(), np.zeros(WIDEST, np.uint8))
        seen = flat[(at + np.arange(len(rows)) * WINDOW)[:, :, None] + np.arange(WIDEST)]
        passed = back[:, :, None, None] * self.weights["filters"][:, None]
        places = seen.ravel()
        to_bytes = np.stack([np.bincount(places, passed[..., e].ravel(), 256) for e in range(EMBEDDING)], axis=1)
        to_bytes[0] = 0
        return {"out": np.maximum(pooled, 0).T @ error, "bias": error.sum(axis=0), "bytes": to_bytes,
                "filters": np.einsum("fw,fwke->fke", back, self.weights["bytes"][seen]) * self.reach}

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.01,
            seed: int = 0) -> None:
        """Adam over the windows of the texts, each text as likely as any other."""
        rows, counts = np.concatenate(texts), np.array([len(text) for text in texts])
        starts = np.cumsum(counts) - counts
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(texts), batch)
            grads = self.gradients(rows[starts[chosen] + draw.integers(0, counts[chosen])], labels[chosen])
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
                self.weights[k] -= (rate * change).astype(np.float32)


def draw_windows(each: int, seed: int):
    """A function for tasks that draws up to ``each`` different windows from every text, from anywhere in it."""
    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            drawn = []
            for text, mark in zip(frame["text"], frame["mark"]):
                rows, _ = windows([text.encode()])
                chosen = np.random.default_rng([seed, mark % 2 ** 63]).permutation(len(rows))[:each]
                drawn.append(rows[np.sort(chosen)].tobytes())
            yield pd.DataFrame({"lang": frame["lang"], "mark": frame["mark"], "windows": drawn})

    return draw


def train(labelled: DataFrame, max_texts: int = 4000, seed: int = 0) -> ByteNetwork:
    """A network for the languages of ``labelled(text, lang)``.

    It learns from ``max_texts`` texts of each language at most, chosen by a seeded hash,
    so that rare languages are not missed. Only windows of these texts reach the driver,
    about ``LEARNED`` in all. Rows without a text or language are passed over. Without any
    labelled row the network knows no language.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("text is not null and lang is not null and text <> ''").select("lang", "text")
    chosen = sample_each(known, "lang", max_texts, seed)
    each = -(-LEARNED // max(1, chosen.count()))
    rows = chosen.mapInPandas(draw_windows(each, seed), "lang string, mark long, windows binary").toPandas()
    rows = rows.sort_values(["lang", "mark"]).groupby("lang").head(max_texts)
    languages = sorted(rows["lang"].unique().tolist())
    network = ByteNetwork(languages, seed)
    if len(languages) > 1:
        network.fit([np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w in rows["windows"]],
                    np.searchsorted(languages, rows["lang"].to_numpy().astype(str)))
    return network


def language_column(text: str | Column, network: ByteNetwork) -> Column:
    """``struct(lang, score)`` of a text column: the likeliest language and its probability.

    The whole text is read. A null text, one without letters, and any text for a
    network without languages are ``UNKNOWN`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if network.languages else []
        for at in range(0, len(known), 256):
            part = known[at:at + 256]
            likely = network.read([texts.iloc[i].encode() for i in part])
            found.loc[part, "lang"] = [network.languages[i] for i in likely.argmax(axis=1)]
            found.loc[part, "score"] = likely.max(axis=1).astype(float)
        return found

    return identify(text)


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Every row of ``docs(text)`` with ``lang_pred`` and ``lang_score``; columns of these names are replaced."""
    ship_package(docs.sparkSession)
    return (docs.withColumn("lang_pred", language_column("text", network))
            .withColumn("lang_score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang")))
