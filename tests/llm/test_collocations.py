"""Phrases of the corpus against a plain count."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import collocations

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_count(rows: list[tuple], least: int, most: int) -> list[tuple]:
    times, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                times[lang].update(tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    found = []
    for lang, counts in times.items():
        frequent = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        covered = {part for phrase, a in frequent.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:])
                   if 100 * a >= 50 * counts[part]}
        ranked = []
        for phrase in frequent.keys() - covered:
            a = counts[phrase]
            parts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, n, phrase.decode(), -a, l, r, total[lang], -score)
                  for n, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


def test_documents_match_a_plain_count(spark, odd, tiny):
    for folder in (odd, tiny):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        found = sorted(tuple(row) for row in collocations.find_collocations(docs, most=50).collect())
        assert found == plain_count([tuple(r) for r in docs.select("lang", "text").collect()], 10, 50)
        assert found


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["en", None]), st.one_of(st.none(), st.lists(
    st.sampled_from(["a", "B", "b", "ç", " ", "-", ".", "!", "\n", "\x0b", "\t", " "]), max_size=60).map(" ".join))), max_size=6))
def test_small_texts_match_a_plain_count(spark, rows):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    found = sorted(tuple(row) for row in collocations.find_collocations(docs, least=2).collect())
    assert found == plain_count(rows, 2, 2_000)


def test_shards_share_their_counts(spark, monkeypatch):
    rows = [("en", "one two three. one two four, " * 3), ("en", "five one two three four!" * 4), ("de", "one two"), ("und", "")]
    monkeypatch.setattr(collocations, "SHARD", 20)
    langs, texts = zip(*((lang, text.encode()) for lang, text in rows))
    indexes = list(collocations.read_indexes(collocations.build_indexes(iter([pa.record_batch({"lang": langs, "text": texts})]))))
    assert len(indexes) > 5
    counts = Counter()
    for lang, index in indexes:
        inside, words, _ = index.single()
        _, pairs, n = index.extend(inside, words)
        real = (pairs > 0).all(axis=1)
        for phrase, times in zip(index.texts(pairs[real]).to_pylist(), n[real]):
            counts[lang, phrase] += times
    assert counts == {("en", "one two"): 10, ("en", "two three"): 7, ("en", "two four"): 3, ("en", "five one"): 4,
                      ("en", "three four"): 4, ("de", "one two"): 1}


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    many = 3_000_000_000
    counts = spark.createDataFrame([("en", "a b", 2, many), ("en", "a", 1, many + 7), ("en", "b", 1, many + 1)],
                                   "lang string, phrase string, size int, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda docs, least: counts)
    row = collocations.find_collocations(counts).first()
    assert row["score"] == 10**6 * many * many // ((many + 7) * (many + 1)) == 999_999
