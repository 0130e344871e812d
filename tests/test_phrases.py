"""Recurring review phrases against a plain-Python recount of the same definition."""

from __future__ import annotations

import unicodedata
from collections import Counter

import regex
from pyspark.ml.feature import StopWordsRemover

from quarry.plans import reviews


def group_of(rating):
    if rating is None:
        return "unrated"
    return "positive" if rating >= 4 else "negative" if rating <= 2 else "mixed"


def test_phrases_match_a_recount(spark, tiny):
    got = sorted(tuple(r[:4]) for r in reviews.review_feedback_topics(spark, tiny).collect())
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    counts: dict[str, Counter] = {}
    for r in spark.read.parquet(f"{tiny}/pizza_reviews.parquet").collect():
        text = unicodedata.normalize("NFC", r["review_text"] or "").lower()
        words = [w for w in regex.findall(r"\p{L}+", text) if w not in stop]
        grams = {f"{a} {b}" for a, b in zip(words, words[1:])}
        counts.setdefault(group_of(r["rating"]), Counter()).update(grams)
    want = []
    for group, c in counts.items():
        ranked = sorted(c.items(), key=lambda x: (-x[1], x[0]))[:20]
        want += [(group, i + 1, p, n) for i, (p, n) in enumerate(ranked)]
    assert got == sorted(want)
