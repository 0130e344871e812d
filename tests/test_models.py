"""Churn and review-sentiment models: held-out quality, coefficient signs and invariances."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import churn, reviews
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def auc(scores: list[float], labels: list[int]) -> float:
    """Area under the ROC curve by the rank-sum formula (ties count half)."""
    pairs = sorted(zip(scores, labels))
    ranks: list[float] = [0.0] * len(pairs)
    i = 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum = sum(r for r, (_, y) in zip(ranks, pairs) if y == 1)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_churn_scores_separate_churners(spark, mid):
    rows = churn.churn_scores(spark, mid).collect()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    assert auc([r["churn_probability"] for r in rows], [r["churned"] for r in rows]) >= 0.75


def test_churn_scores_hold_up_on_unseen_customers(spark, mid):
    features = churn.churn_features(spark, mid)
    train, test = features.randomSplit([0.7, 0.3], seed=11)
    model = churn.fit_churn(train)
    rows = churn.score_churn(model, test).collect()
    assert auc([r["churn_probability"] for r in rows], [r["churned"] for r in rows]) >= 0.7


def test_churn_coefficients_point_the_right_way(spark, mid):
    coef = {r["feature"]: r for r in churn.churn_model_fit(spark, mid).collect()}
    assert set(coef) == {"n_orders", "recency_days", "spend"}
    assert coef["recency_days"]["coefficient"] > 0
    assert min(coef["n_orders"]["coefficient"], coef["spend"]["coefficient"]) < 0
    assert sorted(r["rank"] for r in coef.values()) == [1, 2, 3]


def test_equal_features_get_equal_churn_scores(spark, mid):
    features = churn.churn_features(spark, mid)
    scored = churn.score_churn(churn.fit_churn(features), features).join(features, ["customer_id", "churned"])
    spread = (scored.groupBy("n_orders", "recency_days", "spend")
              .agg(F.countDistinct("churn_probability").alias("k")).where("k > 1").count())
    assert spread == 0


def test_sentiment_classifier_agrees_with_stars(spark, mid):
    scored = reviews.review_sentiment_classifier(spark, mid)
    texts = spark.read.parquet(f"{mid}/pizza_reviews.parquet").select("review_id", "review_text")
    rows = (scored.join(texts, "review_id")
            .where(F.col("label").isNotNull() & (F.length(F.trim("review_text")) > 0)).collect())
    assert rows
    hits = sum(1 for r in rows if (r["p_positive"] >= 0.5) == (r["label"] == 1))
    assert hits / len(rows) >= 0.8
    assert scored.count() == texts.count()


def test_sentiment_classifier_ignores_case_spacing_and_accent_encoding(spark, mid):
    model = reviews.fit_sentiment_classifier(
        spark.read.parquet(f"{mid}/pizza_reviews.parquet").select("review_id", "rating", "review_text"))
    # Made-up review text in four spellings of the same words, plus NULL and empty text.
    texts = ["Café crust was great", "  CAFÉ   crust WAS great ", "Café crust was\ngreat", "café CRUST was great",
             None, ""]
    df = spark.createDataFrame([(i, 4, t) for i, t in enumerate(texts)], "review_id bigint, rating int, review_text string")
    p = {r["review_id"]: r["p_positive"] for r in reviews.score_sentiment(model, df).collect()}
    assert len({round(p[i], 12) for i in range(4)}) == 1
    assert p[4] is not None and p[5] is not None


def test_sentiment_classifier_holds_up_on_unseen_reviews(spark, mid):
    all_reviews = spark.read.parquet(f"{mid}/pizza_reviews.parquet").select("review_id", "rating", "review_text")
    train, test = all_reviews.randomSplit([0.7, 0.3], seed=5)
    model = reviews.fit_sentiment_classifier(train)
    rows = (reviews.score_sentiment(model, test).join(test.select("review_id", "review_text"), "review_id")
            .where(F.col("label").isNotNull() & (F.length(F.trim("review_text")) > 0)).collect())
    hits = sum(1 for r in rows if (r["p_positive"] >= 0.5) == (r["label"] == 1))
    assert rows and hits / len(rows) >= 0.75
