"""Toxicity scores from boosted trees over a few dense features of a text.

A lexicon of words, and of word beginnings, that mark toxic texts is learned from the
labelled texts. A text is then described by how densely and how strongly it uses the
lexicon, how close such words stand to a second person ("you"), and its rates of
capitals, punctuation and disguised spellings. Gradient-boosted trees turn that into a
score, and an isotonic curve, fitted on texts the trees have not seen, turns the score
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.vocabulary import byte_table, join_texts, split_words
from quarry.session import ship_package

#: Parts of the labelled texts; what describes a text of one part is learned from the others.
FOLDS = 5
#: Characters of a word's beginning, which stands for words that share it.
STEM = 5
#: Words between a lexicon word and a second person that still count as close.
REACH = 3
SECOND_PERSON = ["you", "your", "yours", "yourself", "ur", "u", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "sie",
                 "tu", "toi", "ton", "ta", "tes", "te", "vous", "votre", "vos", "usted", "ustedes", "ti", "tus", "su"]
#: Letters that symbols and digits stand for in disguised words.
DISGUISES = bytes.maketrans(b"@4831!0$5+7", b"aabeiiosstt")
SYMBOLS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
#: Symbols that stand for no letter.
REST = bytes(c for c in SYMBOLS.encode() if DISGUISES[c] == c)
LOWER = byte_table()
#: Texts whose bytes are worked on together.
TOGETHER = 1 << 22


@dataclass
class Lexicon:
    """Weights of terms: the first column is learned from all texts, the others each leave out one part."""

    terms: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, FOLDS + 1)))

    def weigh(self, terms: pa.Array, column: int) -> np.ndarray:
        at = pc.index_in(terms, value_set=self.terms).fill_null(len(self.terms)).to_numpy(zero_copy_only=False)
        return np.append(self.weights[:, column], 0.0)[at]


def plain_words(vocabulary: pa.Array) -> pa.Array:
    """Lower-case words without symbols around them and with disguised letters put back: ``1d!ot**`` is ``idiot``."""
    words = pc.ascii_trim(vocabulary.cast(pa.large_string()), SYMBOLS)
    joined = "\n".join(words.to_pylist()).encode().translate(DISGUISES, REST)
    return pa.array(joined.decode().split("\n") if len(words) else [], pa.string())


def stems(words: pa.Array) -> pa.Array:
    """Beginnings of words, marked with a hyphen; a short word has none but itself."""
    return pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, STEM), "-", "")


def groups(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Neighbouring texts of about ``TOGETHER`` characters; a longer text comes alone."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text or "") > TOGETHER:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text or "")
    if some:
        yield some


def count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts of a task hold each term, by part and label."""
    for frame in frames:
        for (part, toxic), rows in frame.groupby(["part", "toxic"]):
            for texts in groups(rows["text"]):
                data, offsets = join_texts(texts)
                words = split_words(data.translate(LOWER))
                plain = plain_words(words.vocabulary)
                text = np.searchsorted(offsets, words.starts, "right")
                for terms in (plain, stems(plain)):
                    coded = terms.dictionary_encode()
                    pairs = np.unique(text * len(coded.dictionary) + coded.indices.to_numpy()[words.ids])
                    counts = np.bincount(pairs % max(1, len(coded.dictionary)), minlength=len(coded.dictionary))
                    yield pd.DataFrame({"term": coded.dictionary.to_pylist(), "part": part, "toxic": toxic, "n": counts})


def learn_lexicon(labelled: DataFrame, most: int = 5_000, least: int = 3) -> Lexicon:
    """The ``most`` telling terms of ``labelled(text, toxic, part)``, each in at least ``least`` toxic texts.

    A term weighs the logarithm of how much likelier toxic texts are to hold it than
    others; terms that are not at least twice as likely are left out.
    """
    sizes = {(row["part"], row["toxic"]): row["n"] for row in
             labelled.groupBy("part", "toxic").agg(F.count("*").alias("n")).collect()}
    counts = labelled.select("text", "part", "toxic").mapInPandas(count_terms, "term string, part int, toxic int, n long")
    parts = [F.sum(F.when((F.col("toxic") == toxic) & (F.col("part") == part), F.col("n")).otherwise(0)).alias(f"n{toxic}{part}")
             for toxic in (0, 1) for part in range(FOLDS)]
    total = [sum((sizes.get((part, toxic), 0) for part in range(FOLDS)), 0) for toxic in (0, 1)]
    toxic, clean = (sum((F.col(f"n{label}{part}") for part in range(FOLDS)), F.lit(0)) for label in (1, 0))
    odds = F.log((toxic + 0.5) / (total[1] + 1.0) / ((clean + 0.5) / (total[0] + 1.0)))
    found = counts.groupBy("term").agg(*parts).where((toxic >= least) & (odds > np.log(2))).orderBy(
        (odds * F.sqrt(toxic)).desc(), "term").limit(most).toPandas()
    if found.empty:
        return Lexicon()
    table = np.stack([found[[f"n{label}{part}" for part in range(FOLDS)]].to_numpy(float) for label in (0, 1)])
    size = np.array([[sizes.get((part, label), 0) for part in range(FOLDS)] for label in (0, 1)], float)
    weights = []
    for left_out in [None, *range(FOLDS)]:
        used = [part for part in range(FOLDS) if part != left_out]
        n, of = table[:, :, used].sum(axis=2), size[:, used].sum(axis=1)
        weights.append(np.log((n[1] + 0.5) / (of[1] + 1) / ((n[0] + 0.5) / (of[0] + 1))) * (n[1] >= least - 1))
    # Weights are multiples of 1/1024, so that sums are the same in any order.
    return Lexicon(pa.array(found["term"], pa.string()), np.round(np.maximum(np.stack(weights, axis=1), 0) * 1024) / 1024)


def describe(texts: Iterable[str | None], lexicon: Lexicon, column: int = 0) -> np.ndarray:
    """The dense features of each text, from the whole text. A text without words has zeros."""
    described = [np.zeros((0, WIDTH))]
    for some in groups(texts):
        data, offsets = join_texts(some)
        described.append(_describe(data, offsets, lexicon, column))
    return np.concatenate(described)


#: Features of a text.
WIDTH = 16


def _describe(data: bytes, offsets: np.ndarray, lexicon: Lexicon, column: int) -> np.ndarray:
    letters = np.frombuffer(data, np.uint8)
    bounds = np.append(offsets, len(data))

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marks, offsets, dtype=np.int64).astype(float)

    upper = (letters >= 65) & (letters <= 90)
    lower = (letters >= 97) & (letters <= 122)
    shouted = (letters == 33) | (letters == 63)
    symbol = np.isin(letters, np.frombuffer(SYMBOLS.encode(), np.uint8))
    size, alphabetic = np.diff(bounds) - 1.0, per_text(upper | lower)
    symbols = per_text(symbol)
    again = np.append(symbol[1:] & (letters[1:] == letters[:-1]), False)

    words = split_words(data.translate(LOWER))
    plain = plain_words(words.vocabulary)
    word, stem = lexicon.weigh(plain, column), lexicon.weigh(stems(plain), column)
    weight = np.maximum(word, stem)[words.ids]
    addressed = pc.is_in(plain, value_set=pa.array(SECOND_PERSON)).to_numpy(zero_copy_only=False)[words.ids]
    # Words that hold a symbol or digit between letters, and are no plain hyphenated or shortened words.
    inner = pc.ascii_trim(words.vocabulary.cast(pa.large_string()), SYMBOLS + "0123456789")
    disguised = pc.match_substring_regex(inner, r"[^\W\d_][@$!+*#%&0-9]+[^\W\d_]").to_numpy(zero_copy_only=False)[words.ids]

    first = np.searchsorted(words.starts, bounds)

    def sums(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(values)])
        return total[first[1:]] - total[first[:-1]]

    near = np.concatenate([[0], np.cumsum(addressed)])
    at = np.arange(len(words.ids))
    begin, end = (np.repeat(edge, np.diff(first)) for edge in (first[:-1], first[1:]))
    close = near[np.minimum(at + REACH + 1, end)] > near[np.maximum(at - REACH, begin)]
    repeated = (np.diff(words.ids, prepend=-1) == 0) & (np.diff(words.pieces, prepend=-1) == 0)
    count = np.diff(first).astype(float)
    many, bytes_ = np.maximum(count, 1), np.maximum(size, 1)
    strongest = np.zeros(len(offsets))
    full = count > 0
    if len(weight):
        strongest[full] = np.maximum.reduceat(weight, first[:-1][full])
    strong, some = weight > 2.5, weight > 1
    return np.column_stack([
        sums(weight) / many, sums(strong) / many, np.log1p(sums(strong)), np.log1p(sums(some)), strongest,
        sums(word[words.ids] > 2.5) / many, np.log1p(sums(weight * close)), sums(addressed) / many,
        per_text(upper) / np.maximum(alphabetic, 1), per_text(shouted) / bytes_, symbols / bytes_, per_text(again) / bytes_,
        sums(disguised) / many, np.log1p(count), size / many, sums(repeated) / many])


@dataclass
class Trees:
    """Boosted trees of equal depth: each level of a tree asks one question of every node."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[at, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return total


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 32,
         smoothing: float = 2.0) -> Trees:
    """Boost trees on the logistic loss, choosing every cut among ``bins`` quantiles of a feature."""
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    width = rows.shape[1]
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(width)], axis=1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    inner = 2 ** depth - 1
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)))
    total = np.full(len(rows), model.base)
    at = np.arange(len(rows))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            sums = [np.bincount(cell.ravel(), np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                    for v in (slope, curve)]
            left, right = [s[:, :, :-1] for s in sums], [s[:, :, -1:] - s[:, :, :-1] for s in sums]
            gain = sum(g * g / (h + smoothing) for g, h in (left, right))
            gain[(left[1] < 0.5) | (right[1] < 0.5)] = -1
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            usable = gain.reshape(nodes, -1).max(axis=1) > 0
            model.features[tree, first:first + nodes] = feature
            model.cuts[tree, first:first + nodes] = np.where(usable, cuts[cut, feature], np.inf)
            here = node - first
            node = 2 * node + 1 + (rows[at, feature[here]] > model.cuts[tree, node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing)
        model.leaves[tree] = value
        total += value[leaf]
    return model


def rising_curve(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The isotonic fit of labels to scores, as points of a curve: neighbours out of order are pooled."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # score sum, label sum, count
    for score, label in zip(scores[order], labels[order]):
        blocks.append([score, label, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


@dataclass
class ToxicityModel:
    """The lexicon, the trees, and the curve from their score to a probability."""

    lexicon: Lexicon
    trees: Trees | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def probabilities(self, texts: Iterable[str | None]) -> np.ndarray:
        rows = describe(texts, self.lexicon)
        if self.trees is None:
            return np.full(len(rows), 0.5)
        scores = self.trees.scores(rows)
        # A hundredth of the plain chance keeps texts in order that calibrate alike.
        return 0.99 * np.interp(scores, *self.curve) + 0.01 / (1 + np.exp(-np.clip(scores, -30, 30)))


def fit(lexicon: Lexicon, rows: np.ndarray, labels: np.ndarray, parts: np.ndarray) -> ToxicityModel:
    """Trees from all rows; the curve from the scores that trees grown on the other parts give each part."""
    unseen = np.zeros(len(labels))
    for part in np.unique(parts):
        out = parts == part
        unseen[out] = grow(rows[~out], labels[~out]).scores(rows[out]) if (~out).any() else 0.0
    return ToxicityModel(lexicon, grow(rows, labels), rising_curve(unseen, labels))


def sample_texts(docs: DataFrame, labels: DataFrame, max_texts: int, seed: int) -> DataFrame:
    """About ``max_texts`` different labelled texts as ``(text, toxic, part)``.

    A seeded hash of the text chooses them. Copies of a text count once, as toxic if one of
    them is labelled so. Only ids, hashes and labels are exchanged; the chosen ids, whose
    number is bounded, are sent to the texts.
    """
    mark = F.xxhash64(F.lit(seed), "text")
    marked = docs.where("text is not null").select("doc_id", mark.alias("mark"))
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = marked.join(known, "doc_id").groupBy("mark").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    share = max_texts / max(1, texts.count())
    chosen = texts.where(F.shiftrightunsigned("mark", 11) * F.lit(2.0 ** -53) < share).select(
        "doc_id", "mark", "toxic", F.pmod("mark", F.lit(FOLDS)).cast("int").alias("part"))
    # The hash is compared again in case an id stands for several texts.
    found = docs.select("doc_id", "text", mark.alias("mark")).join(F.broadcast(chosen), ["doc_id", "mark"])
    return found.select("text", "toxic", "part")


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, seed: int = 0) -> ToxicityModel:
    """A model from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    It learns from about ``max_texts`` different texts (see ``sample_texts``). Only counts of
    terms and the features of these texts reach the driver. Rows without a label or text are
    passed over. With no labelled rows, or none of one kind, every text scores 0.5.
    """
    ship_package(docs.sparkSession)
    chosen = sample_texts(docs, labels, max_texts, seed)
    lexicon = learn_lexicon(chosen)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, rows in frame.groupby("part"):
                yield pd.DataFrame({"toxic": rows["toxic"], "part": part,
                                    "features": list(describe(rows["text"], lexicon, int(part) + 1))})

    rows = chosen.mapInPandas(features, "toxic int, part int, features array<double>").toPandas()
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(lexicon)
    # The order of arrival must not matter: sums of doubles depend on it.
    table = np.column_stack([rows["toxic"], rows["part"], np.stack(rows["features"].to_numpy())])
    table = table[np.lexsort(table.T)]
    return fit(lexicon, table[:, 2:], table[:, 0], table[:, 1])


def toxicity_column(text: str | Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic. The whole text is read; null and empty texts are scored alike."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(texts))

    return score(text)
