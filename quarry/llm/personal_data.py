"""Personal data in texts: patterns, and a skip-chain model for mentions that the patterns miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
A conditional random field then labels every token with a digit or an @. Besides
its neighbour a token is tied to another mention of the same digits or letters,
however far away, so a number proven to be a phone number once pulls its other
mentions along, however their digits are grouped. Labels are inferred by loopy message passing over the whole
document, with the pattern matches held fixed; they only ever add spans. Other
tokens cannot be personal data here, which is why leaving them out is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import bounded_sample
from quarry.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Spans the model adds have their own names, so that they can be told from proven ones.
LIKE = tuple(f"{k}_like" for k in KINDS)
#: Probability from which the model adds a span.
SURE = 0.9
#: Messages have settled when none changes by more; loops that keep swinging end after ``ROUNDS``.
SETTLED = 1e-3
ROUNDS = 1000
#: Texts that a task looks at together.
TOGETHER = 500
#: Mentions are the same number if this many last digits agree; the longest agreement counts.
ENDINGS = (16, 13, 10, 7)
#: Weight for equal labels of two mentions, from which training starts and to which it is drawn.
SAME = 8.0

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
NOT_DIGIT = re.compile(r"[^0-9]+")
FEATURES = 18
#: Counts of the labels around a token: two sides, two kinds of edges.
AROUND = 4 * (len(KINDS) + 1)


def luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all proven spans, by kind and start; positions are code points."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            last = found.end()
            spans.append((0, start, last))
        at = text.find("@", max(last, at + 1))
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append((1, *found.span()))
    for found in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", found[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *found.span()))
    for found in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(NOT_DIGIT.sub("", found[0])) <= 15:
            spans.append((3, *found.span()))
    return spans


def features(token: str) -> list[float]:
    """What a token looks like, apart from its neighbours."""
    digits = NOT_DIGIT.sub("", token)
    count = len(digits)
    return [1, count == 0, 1 <= count <= 2, count == 3, count == 4, 5 <= count <= 7, 8 <= count <= 15,
            16 <= count <= 19, count > 19, 16 <= count <= 19 and luhn(digits), "@" in token,
            "@" in token and "." in token.rsplit("@", 1)[1], token[0] == "+", token[0] == "(", token.count(".") == 3,
            "-" in token, any(c.isalpha() for c in token), count == len(token)]


class Graph:
    """The tokens of many documents: features, known labels (0 for none, then ``KINDS``) and edges.

    ``edges`` has rows ``(first, second, kind)``; kind 0 ties neighbours in the text, kind 1
    a token to the first proven mention of its number or letters, or else to the first one.
    """

    def __init__(self, texts: Iterable[str | None]):
        self.places, self.spans, looks, labels, edges = [], [], [], [], []
        for doc, text in enumerate(texts):
            text = text or ""
            tokens = [m.span() for m in TOKEN.finditer(text)]
            spans = pattern_spans(text) if tokens else []
            self.spans.append(spans)
            base, runs, digits = len(self.places), [], []
            #: Where each number or word is mentioned, as first and last token.
            mentions: dict[str, list[tuple[int, int]]] = {}
            covered: dict[tuple[int, int, int], list[int]] = {}
            by_start, n = sorted(spans, key=lambda s: s[1]), 0
            for i, (start, end) in enumerate(tokens):
                node = base + i
                token = text[start:end]
                near = i > 0 and start - tokens[i - 1][1] < 3 and not text[tokens[i - 1][1]:start].strip()
                if near:
                    edges.append((node - 1, node, 0))
                digits.append(NOT_DIGIT.sub("", token))
                joined = near and digits[i - 1] and not any(c.isalpha() or c == "@" for c in token)
                runs.append(runs[-1] if joined else i)
                note_mentions(mentions, digits, runs[i], i, token)
                while n < len(by_start) and by_start[n][2] <= start:
                    n += 1
                inside = n < len(by_start) and by_start[n][1] < end
                labels.append(by_start[n][0] + 1 if inside else 0)
                if inside:
                    covered.setdefault(by_start[n], []).append(i)
                looks.append(features(token))
                self.places.append((doc, start, end))
            for (_, start, end), inner in covered.items():
                note_mentions(mentions, [NOT_DIGIT.sub("", text[start:end])], 0, 0, text[start:end], (inner[0], inner[-1]))
            edges += [(base + one, base + other, 1) for one, other in ties(mentions, runs, labels[base:])]
        self.features = np.array(looks, float).reshape(-1, FEATURES)
        self.labels = np.array(labels, np.int64)
        self.edges = np.array(edges, np.int64).reshape(-1, 3)

    def situations(self) -> tuple[np.ndarray, np.ndarray]:
        """All that training needs to know: the different situations of tokens, and how many tokens are in each.

        A situation is a row of the token's label, its features, and how many tokens of each
        label it is tied to, by side and kind of edge. Unproven mentions of something proven
        are left out, as their label is not known.
        """
        first, second, kind = self.edges.T
        open_label = np.zeros(len(self.labels), bool)
        open_label[second[(kind == 1) & (self.labels[first] > 0) & (self.labels[second] == 0)]] = True
        first, second, kind = self.edges[~(open_label[first] | open_label[second])].T
        around = np.zeros((len(self.labels), 2, 2, len(KINDS) + 1), np.int32)
        np.add.at(around, (second, 0, kind, self.labels[first]), 1)
        np.add.at(around, (first, 1, kind, self.labels[second]), 1)
        rows = np.column_stack([self.labels, self.features, around.reshape(len(around), AROUND)]).astype(np.int32)
        return np.unique(rows[~open_label], axis=0, return_counts=True)


def note_mentions(mentions: dict[str, list[tuple[int, int]]], digits: list[str], run: int, last: int, token: str,
                  place: tuple[int, int] | None = None) -> None:
    """Add what ends with token ``last`` to ``mentions``: the last digits since token ``run``, and a token's letters.

    ``place`` replaces the first and last token of the mention.
    """
    first, ending = last, digits[last]
    while first > run and len(ending) < ENDINGS[0]:
        first -= 1
        ending = digits[first] + ending
    for length in ENDINGS:
        if len(ending) >= length:
            while len(ending) - len(digits[first]) >= length:
                ending = ending[len(digits[first]):]
                first += 1
            mentions.setdefault(ending[-length:], []).append(place or (first, last))
    letters = token.lower().strip(".,;:()")
    if len(digits[last]) < ENDINGS[-1] <= len(letters):
        mentions.setdefault(f"={letters}", []).append(place or (last, last))


def ties(mentions: dict[str, list[tuple[int, int]]], runs: list[int], labels: list[int]) -> list[tuple[int, int]]:
    """Pairs of tokens that mention the same; every token is tied once at most, to a proven mention if there is one."""
    hubs = []
    for key, places in mentions.items():
        if len(places) > 1:
            hub = next((last for _, last in places if labels[last]), places[0][1])
            hubs.append((not labels[hub], -len(key), hub, places))
    pairs: dict[int, int] = {}
    for unproven, _, hub, places in sorted(hubs, key=lambda h: h[:3]):
        for first, last in places:
            for token in range(first, last + 1):
                # Parts of one number are neighbours already.
                if token != hub and (runs[token] != runs[hub] or not unproven and not labels[token]):
                    pairs.setdefault(token, hub)
    return [(hub, token) for token, hub in pairs.items()]


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


class SkipChainModel:
    """Weights of token features, and of label pairs on both kinds of edges."""

    def __init__(self) -> None:
        labels = len(KINDS) + 1
        self.look = np.zeros((FEATURES, labels))
        self.pair = np.stack([np.zeros((labels, labels)), SAME * np.eye(labels)])

    def fit(self, situations: np.ndarray, counts: np.ndarray, steps: int = 300, rate: float = 0.1) -> None:
        """Maximise the pseudo-likelihood of the pattern labels: of each label given those it is tied to.

        ``situations`` are rows of ``Graph.situations``, and ``counts`` says how many tokens are in each.
        """
        labels = len(KINDS) + 1
        known, looks, around = np.split(situations.astype(float), [1, 1 + FEATURES], axis=1)
        known = np.eye(labels)[known[:, 0].astype(int)]
        share = (counts / max(1, counts.sum()))[:, None]
        start = SkipChainModel()
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.look, self.pair)]
        for step in range(1, steps + 1):
            beside = np.stack([self.pair, self.pair.transpose(0, 2, 1)]).reshape(-1, labels)
            scores = looks @ self.look + around @ beside
            error = (np.exp(scores - log_sum(scores, 1)[:, None]) - known) * share
            after, before = (around.T @ error).reshape(2, *self.pair.shape)
            pair = after + before.transpose(0, 2, 1)
            pair[1] = (pair[1] + pair[1].T) / 2
            for values, prior, grad, (mean, square) in zip((self.look, self.pair), (start.look, start.pair),
                                                           (looks.T @ error, pair), moments, strict=True):
                grad = grad + 1e-4 * (values - prior)
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Probability of each label for each token, by damped loopy message passing until the messages settle."""
        own = graph.features @ self.look
        proven = graph.labels > 0
        own[proven] = -50.0
        own[proven, graph.labels[proven]] = 50.0
        first, second, kind = graph.edges.T
        there, back = np.zeros((2, len(kind), own.shape[1]))
        docs = np.array([doc for doc, _, _ in graph.places], np.int64)[first]
        live = np.arange(len(kind))
        for _ in range(ROUNDS):
            if not len(live):
                break
            one, other, pair = first[live], second[live], self.pair[kind[live]]
            total = own.copy()
            np.add.at(total, other, there[live])
            np.add.at(total, one, back[live])
            onward = log_sum((total[one] - back[live])[:, :, None] + pair, 1)
            inward = log_sum((total[other] - there[live])[:, None, :] + pair, 2)
            onward = (there[live] + onward - onward.max(axis=1, keepdims=True)) / 2
            inward = (back[live] + inward - inward.max(axis=1, keepdims=True)) / 2
            change = np.maximum(np.abs(onward - there[live]), np.abs(inward - back[live])).max(axis=1)
            there[live], back[live] = onward, inward
            # Each document stops by itself, so its result does not depend on the others.
            live = live[np.isin(docs[live], docs[live][change > SETTLED])]
        np.add.at(own, second, there)
        np.add.at(own, first, back)
        return np.exp(own - log_sum(own, 1)[:, None]) if len(own) else own


def find_spans(texts: list[str | None], model: SkipChainModel) -> list[list[tuple[str, int, int]]]:
    """All spans ``(kind, start, end)`` of each text: the proven ones by kind and start, then those the model adds."""
    graph = Graph(texts)
    added: list[list[list[int]]] = [[] for _ in texts]
    beliefs = model.beliefs(graph)
    if len(beliefs):
        label = beliefs.argmax(axis=1)
        for node in np.flatnonzero((label > 0) & (graph.labels == 0) & (beliefs.max(axis=1) >= SURE)).tolist():
            doc, start, end = graph.places[node]
            token = texts[doc][start:end]
            start += len(token) - len(token.lstrip(".,;:!?|\"'"))
            end -= len(token) - len(token.rstrip(".,;:!?|\"'"))
            kind, before = int(label[node]) - 1, added[doc][-1] if added[doc] else None
            if before and before[0] == kind and start - before[2] == 1:
                before[2] = end
            else:
                added[doc].append([kind, start, end])
    return [[(KINDS[k], s, e) for k, s, e in proven] + [(LIKE[k], s, e) for k, s, e in sorted(more)]
            for proven, more in zip(graph.spans, added, strict=True)]


def count_situations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The situations in whole texts ``(text)``, each as bytes, with their counts."""
    for frame in frames:
        for at in range(0, len(frame), TOGETHER):
            rows, counts = Graph(frame["text"].iloc[at:at + TOGETHER]).situations()
            yield pd.DataFrame({"situation": [row.tobytes() for row in rows], "n": counts})


def train(docs: DataFrame, max_texts: int = 3000, seed: int = 0) -> SkipChainModel:
    """A model that learns from the pattern matches in at most ``max_texts`` whole texts of ``docs(text)`` with a
    digit or an @, chosen by a seeded hash. Only the different situations of tokens reach the driver."""
    likely = bounded_sample(docs.select("text").where(F.col("text").rlike("[0-9@]")), max_texts, seed)
    ship_package(docs.sparkSession)
    found = likely.mapInPandas(count_situations, "situation binary, n long").groupBy("situation").agg(F.sum("n").alias("n"))
    rows = sorted((bytes(row["situation"]), row["n"]) for row in found.collect())
    model = SkipChainModel()
    model.fit(np.frombuffer(b"".join(row for row, _ in rows), np.int32).reshape(-1, 1 + FEATURES + AROUND),
              np.array([n for _, n in rows], float))
    return model


def spans_column(text: str | Column, model: SkipChainModel) -> Column:
    """The spans of a text column as an array of ``struct(kind, start, end)``; empty for a null text."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(texts), TOGETHER):
            found += [[{"kind": k, "start": s, "end": e} for k, s, e in one]
                      for one in find_spans(texts.iloc[at:at + TOGETHER].tolist(), model)]
        return pd.Series(found, dtype=object)

    return spans(text)
