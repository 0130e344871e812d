"""Finding benchmark items inside training documents.

Every passage of a document is a query against an inverted index of the items. A
passage retrieves all items of which it covers at least ``THRESHOLD`` of the BM25
weight, by block-max WAND: posting lists carry the highest weight of each block,
so blocks and items that cannot reach the threshold are skipped. What is retrieved
counts as a leak only if question and answer both overlap with the text there.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.words import batches, word_hashes
from quarry.session import ship_package

#: Items are indexed in parts of this many words; a passage is two such stretches, and passages overlap by one.
STRETCH = 64
#: Part of an item's BM25 weight that a passage must cover.
THRESHOLD = 0.7
#: Groups of items for the bound that rules out most passages, and the items a word may be in to count as rare there.
GROUPS = 64
RARE = 16
#: Postings in a block.
BLOCK = 32
#: Words in a shingle, and the part of an item's shingles that must be in the text.
SHINGLE = 5
OVERLAP = 0.8
#: Items in one index; more items are indexed and searched in blocks.
ITEMS = 20_000


def split(text: str | None) -> list[int]:
    """The hashes of a text's words in lower case, without symbols."""
    return word_hashes(np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8), symbols=False)[0].tolist()


def overlap(words: list[int], text: list[int]) -> float:
    """The part of the words' shingles that are in the text; 1 without words. Fewer words than ``SHINGLE`` are one."""
    size = min(SHINGLE, len(words))
    if not size:
        return 1.0
    own, there = ({tuple(run[i:i + size]) for i in range(len(run) - size + 1)} for run in (words, text))
    return len(own & there) / len(own)


class ItemIndex:
    """Posting lists of the parts of benchmark items, with weights relative to the whole part."""

    def __init__(self, items: list[tuple[str | None, str | None]], k1: float = 1.2, b: float = 0.75):
        self.sides = [[split(side) for side in item] for item in items]
        self.length, self.owner, parts = [], [], []
        for n, (question, answer) in enumerate(self.sides):
            words = question + answer
            self.length.append(len(words))
            for at in range(0, len(words), STRETCH):
                self.owner.append(n)
                parts.append(Counter(words[at:at + STRETCH]))
        sizes = [sum(p.values()) for p in parts]
        usual = sum(sizes) / max(1, len(sizes))
        among = Counter(w for p in parts for w in p)
        postings = defaultdict(list)
        for n, part in enumerate(parts):
            gain = {w: np.log1p((len(parts) - among[w] + 0.5) / (among[w] + 0.5)) * c * (k1 + 1)
                    / (c + k1 * (1 - b + b * sizes[n] / usual)) for w, c in part.items()}
            whole = sum(gain.values())
            for w, g in gain.items():
                postings[w].append((n, g / whole))
        self.terms = np.array(sorted(postings), np.uint64)
        self.parts = [[n for n, _ in postings[w]] for w in self.terms.tolist()]
        self.gains = [[g for _, g in postings[w]] for w in self.terms.tolist()]
        self.block_gain = [[max(g[i:i + BLOCK]) for i in range(0, len(g), BLOCK)] for g in self.gains]
        self.top_gain = np.array([max(g) for g in self.gains] + [0.0])
        self._bound_groups(len(parts))

    def _bound_groups(self, count: int) -> None:
        """For groups of parts: the highest gain of each rare word, and the most that frequent words can add."""
        self.rare_gain = np.zeros((len(self.terms) + 1, GROUPS), np.float32)
        frequent = np.zeros(count)
        for term, (parts, gains) in enumerate(zip(self.parts, self.gains, strict=True)):
            if len(parts) > RARE:
                frequent[parts] += gains
            else:
                np.maximum.at(self.rare_gain[term], np.array(parts) % GROUPS, gains)
        self.frequent = np.zeros(GROUPS, np.float32)
        np.maximum.at(self.frequent, np.arange(count) % GROUPS, frequent)

    def retrieve(self, terms: list[int]) -> dict[int, float]:
        """All parts of which the distinct terms cover at least ``THRESHOLD``, by block-max WAND."""
        found = {}
        lists = [[self.parts[t][0], 0, t] for t in terms]  # part under the cursor, cursor, term
        while lists:
            lists.sort()
            reach, pivot = 0.0, None
            for n, (_, _, t) in enumerate(lists):
                reach += self.top_gain[t]
                if reach >= THRESHOLD:
                    pivot = n
                    break
            if pivot is None:
                break
            part = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == part:
                pivot += 1
            ahead = lists[:pivot + 1]
            blocks = [self._block(t, at, part) for _, at, t in ahead]
            if sum(gain for gain, _ in blocks) >= THRESHOLD:
                score = 0.0
                for cursor in ahead:
                    self._advance(cursor, part)
                    if cursor[0] == part:
                        score += self.gains[cursor[2]][cursor[1]]
                        self._advance(cursor, part + 1)
                if score >= THRESHOLD:
                    found[part] = score
            else:  # no part up to the nearest end of a block can reach the threshold
                beyond = min(end for _, end in blocks) + 1
                if pivot + 1 < len(lists):
                    beyond = min(beyond, lists[pivot + 1][0])
                for cursor in ahead:
                    self._advance(cursor, max(beyond, part + 1))
            lists = [c for c in lists if c[0] is not None]
        return found

    def _block(self, term: int, at: int, part: int) -> tuple[float, float]:
        """Highest gain in the block that would hold ``part``, and the last part of that block."""
        parts = self.parts[term]
        block = at // BLOCK
        while (block + 1) * BLOCK < len(parts) and parts[(block + 1) * BLOCK - 1] < part:
            block += 1
        last = parts[min(len(parts), (block + 1) * BLOCK) - 1]
        return (self.block_gain[term][block], last) if last >= part else (0.0, float("inf"))

    def _advance(self, cursor: list, part: float) -> None:
        """Move a cursor to the first posting at or after ``part``; its part is None at the end of the list."""
        parts = self.parts[cursor[2]]
        while cursor[1] < len(parts) and parts[cursor[1]] < part:
            cursor[1] += 1
        cursor[0] = parts[cursor[1]] if cursor[1] < len(parts) else None

    def leaks(self, texts: Iterable[str | None]) -> Iterator[list[dict]]:
        """For each text the items that it repeats, with their best score and overlaps."""
        if not len(self.terms):
            yield from ([] for _ in texts)
            return
        for data, offsets in batches(t.lower() if t else t for t in texts):
            words, places = word_hashes(data, symbols=False)
            terms = np.searchsorted(self.terms, words)
            terms[self.terms[np.minimum(terms, len(self.terms) - 1)] != words] = len(self.terms)
            edges = np.append(np.searchsorted(places, offsets), len(words)).tolist()
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                yield self._leaks(words[start:end], terms[start:end]) if end > start else []

    def _leaks(self, words: np.ndarray, terms: np.ndarray) -> list[dict]:
        sums = np.add.reduceat(self.rare_gain[terms], np.arange(0, len(words), STRETCH), axis=0)
        sums[:-1] += sums[1:]
        found: dict[int, dict] = {}
        for start in (np.flatnonzero((sums + self.frequent).max(axis=1) >= THRESHOLD) * STRETCH).tolist():
            distinct = np.unique(terms[start:start + 2 * STRETCH])
            if (self.rare_gain[distinct].sum(axis=0) + self.frequent).max() < THRESHOLD:
                continue
            for part, score in self.retrieve(distinct[distinct < len(self.terms)].tolist()).items():
                item = self.owner[part]
                if item in found and found[item]["score"] >= score:
                    continue
                room = self.length[item]
                near = words[max(0, start - room):start + 2 * STRETCH + room].tolist()
                question, answer = (overlap(side, near) for side in self.sides[item])
                if question >= OVERLAP and answer >= OVERLAP:
                    found[item] = {"item": item, "score": float(min(score, 1.0)), "question_overlap": question,
                                   "answer_overlap": answer}
        return [found[i] for i in sorted(found)]


def build_indexes(items: DataFrame) -> list[tuple[list, ItemIndex]]:
    """Indexes over all of ``items(item_id, question, answer)``, each with the ids of its items.

    An index holds about ``ITEMS`` items, which bounds what tasks are sent; a larger
    benchmark gives more indexes, and every document is held against each. Items
    without a word match nothing, and repeated items count once.
    """
    items = items.select("item_id", "question", "answer").distinct()
    blocks = items.count() // ITEMS + 1
    indexes = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)) == block).collect()
        rows.sort(key=lambda r: (r["item_id"] is None, r["item_id"], r["question"] or ""))
        indexes.append(([r["item_id"] for r in rows], ItemIndex([(r["question"], r["answer"]) for r in rows])))
    return indexes


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each item that a row of ``docs(doc_id, text)`` repeats:
    ``(doc_id, item_id, score, question_overlap, answer_overlap)``. Null and empty texts repeat nothing."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    schema = (StructType([docs.schema["doc_id"], items.schema["item_id"]])
              .add("score", "double").add("question_overlap", "double").add("answer_overlap", "double"))

    def search(ids: list, index: ItemIndex, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc, ids[leak["item"]], leak["score"], leak["question_overlap"], leak["answer_overlap"])
                    for doc, leaks in zip(frame["doc_id"], index.leaks(frame["text"]), strict=True) for leak in leaks]
            yield pd.DataFrame(rows, columns=schema.names)

    return reduce(DataFrame.union, [docs.mapInPandas(partial(search, ids, index), schema)
                                    for ids, index in build_indexes(items)])


def _clean(text: str, index: ItemIndex) -> Column:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not leaks for leaks in index.leaks(texts)], dtype=bool)

    return clean(text)


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``text`` repeats an item; all columns are kept."""
    ship_package(docs.sparkSession)
    return reduce(lambda left, found: left.where(_clean("text", found[1])), build_indexes(items), docs)
