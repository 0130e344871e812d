"""Toxicity scores on made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import toxicity

#: Invented insults and harmless words, made up for the test.
INSULTS = ["blorgface", "snivelrat", "gruntpig", "mudbrain"]
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "wen") for b in ("ra", "ne", "vol", "dis", "po", "gan")]


def made_up_text(draw: random.Random, toxic: bool) -> str:
    words = draw.choices(WORDS, k=draw.randint(8, 60))
    for _ in range(draw.randint(1, 3) if toxic else 0):
        insult = draw.choice(INSULTS)
        words.insert(draw.randrange(len(words)), draw.choice([insult, insult.upper() + "!!", insult.replace("o", "0")]))
    return " ".join(words)


def learn(spark, rows: list[tuple], parts: int = 2) -> toxicity.ToxicityModel:
    frame = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, toxic int").repartition(parts)
    return toxicity.train(frame.select("doc_id", "text", F.lit(1).alias("mark")), frame.select("doc_id", "toxic"))


def test_unseen_texts_are_told_apart(spark):
    draw = random.Random(5)
    rows = [(made_up_text(draw, n % 5 == 0), int(n % 5 == 0)) for n in range(900)]
    model = learn(spark, rows[:600] + [(None, 1), ("no label", None)])
    chances = model.probabilities([text for text, _ in rows[600:]])
    toxic = np.array([label for _, label in rows[600:]]) == 1
    assert (chances[toxic] >= 0.5).mean() > 0.9
    assert (chances[~toxic] < 0.5).mean() > 0.97


def test_whole_texts_and_odd_rows_are_scored(spark):
    draw = random.Random(6)
    rows = [(made_up_text(draw, n % 3 == 0), n % 3 == 0) for n in range(300)]
    model = learn(spark, [(t, int(l)) for t, l in rows])
    long = " ".join(draw.choices(WORDS, k=400_000))
    texts = [None, "", " \n", "?", long, long + " " + " ".join(INSULTS * 20_000), "ein kurzer Text"]
    frame = spark.createDataFrame([(n, t, "kept") for n, t in enumerate(texts)], "id int, text string, score string")
    scores = dict(frame.select("id", toxicity.toxicity_column("text", model).alias("chance")).collect())
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1]
    assert scores[5] > scores[4]
    together = model.probabilities(texts)
    assert all(abs(model.probabilities([t])[0] - together[n]) < 1e-12 for n, t in enumerate(texts))


def test_without_both_labels_every_text_scores_a_half(spark):
    for rows in ([], [("fine", 0), ("also fine", 0)]):
        model = learn(spark, rows)
        assert list(model.probabilities(["anything", None])) == [0.5, 0.5]


def test_training_repeats(spark):
    draw = random.Random(7)
    rows = [("You " + made_up_text(draw, n % 4 == 0), int(n % 4 == 0)) for n in range(200)]
    texts = [made_up_text(draw, n % 2 == 0) for n in range(40)]
    first, again = (learn(spark, rows, parts).probabilities(texts) for parts in (1, 5))
    assert np.array_equal(first, again)


def test_copies_do_not_crowd_out_other_texts(spark):
    docs = spark.createDataFrame([(n, "the same text" if n % 3 else f"text {n}") for n in range(3000)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    chosen = toxicity.sample_texts(docs, labels, 300, 1).toPandas()
    assert chosen["text"].is_unique
    assert 220 < len(chosen) < 380
    assert toxicity.sample_texts(docs, labels, 5000, 1).count() == 1001


def test_rising_curve_pools_neighbours_out_of_order():
    scores, chances = toxicity.rising_curve(np.array([3.0, 1.0, 2.0, 4.0]), np.array([0.0, 0.0, 1.0, 1.0]))
    assert list(scores) == [1.0, 2.5, 4.0]
    assert list(chances) == [0.0, 0.5, 1.0]


def test_disguised_words_become_plain():
    from quarry.llm.vocabulary import split_words

    words = split_words(b"gr@ntp1g!! **mudbrain** (m-u-d) 7even")
    assert toxicity.plain_words(words.vocabulary).to_pylist() == ["grantpig", "mudbrain", "mud", "teven"]
