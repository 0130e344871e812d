"""Customer reviews: word-list sentiment, a learned sentiment classifier and recurring phrases.

Words are maximal runs of Unicode letters after NFC normalisation and
lower-casing (:mod:`quarry.functions.text`), so case and accent encoding do
not change a result. Word-list scoring explodes words map-side, joins the small
word list (broadcast by the planner under its size threshold), and reduces per
review before any shuffle; a review's words never leave its partition
un-aggregated.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import words
from quarry.plans.sales import item_key
from quarry.plans.sales_quality import output_folder
from quarry.sources.tables import read_table


def reviews_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pizza_reviews")


def sentiment_label(score) -> F.Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def score_reviews(reviews: DataFrame, lexicon: DataFrame, text: str = "review_text",
                  key: str = "review_id") -> DataFrame:
    """``review_id, score, n_matched, sentiment`` for every review (0 and neutral without matches).

    The reviews are read once: a review without words keeps one row, and the
    words of a review are added up in their own task before the shuffle.
    """
    tokens = reviews.select(key, F.explode_outer(words(text)).alias("token"))
    lex = lexicon.select("token", F.col("score").cast("int").alias("_s"), F.lit(1).alias("_n"))
    per = tokens.join(lex, "token", "left").groupBy(key).agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("int").alias("score"), F.count("_n").cast("int").alias("n_matched"))
    return per.select(key, "score", "n_matched", sentiment_label(F.col("score")).alias("sentiment"))


def review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return score_reviews(reviews_of(spark, folder), read_table(spark, folder, "sentiment_lexicon"))


def sentiment_by_pizza(reviews: DataFrame, scores: DataFrame, menu: DataFrame) -> DataFrame:
    """Per pizza name (NULL for missing or unknown items): review counts by label, mean score and rating."""
    m = menu.select(item_key("item_id").alias("_k"), "pizza_name")
    r = reviews.select("review_id", "rating", item_key("item_id").alias("_k")).join(m, "_k", "left")
    j = r.join(scores, "review_id")
    return j.groupBy("pizza_name").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("n_positive"),
        F.count(F.when(F.col("sentiment") == "neutral", 1)).alias("n_neutral"),
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("n_negative"),
        F.avg("score").alias("mean_score"),
        F.avg("rating").alias("mean_rating"),
    )


def review_sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every review, write the scores and the per-pizza summary; returns the summary."""
    out = output_folder(spark, "review_sentiment_report", folder)
    reviews = reviews_of(spark, folder)
    scores = score_reviews(reviews, read_table(spark, folder, "sentiment_lexicon"))
    scores.write.mode("overwrite").parquet(f"{out}/review_scores")
    scores = spark.read.parquet(f"{out}/review_scores")
    summary = sentiment_by_pizza(reviews, scores, read_table(spark, folder, "pizza_menu"))
    summary.write.mode("overwrite").parquet(f"{out}/pizza_summary")
    return spark.read.parquet(f"{out}/pizza_summary")


# ---------------------------------------------------------------- learned classifier

def rating_label(rating: str = "rating") -> F.Column:
    """1 for 4-5 stars, 0 for 1-2 stars, NULL for 3 stars or no rating."""
    r = F.col(rating)
    return F.when(r >= 4, 1).when(r <= 2, 0).cast("int")


def _tokens(reviews: DataFrame, text: str = "review_text") -> DataFrame:
    return reviews.withColumn("tokens", words(text))


def classifier_pipeline(num_features: int = 1 << 18) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit_sentiment_classifier(reviews: DataFrame) -> PipelineModel:
    """Fit on reviews with a star label and non-empty text."""
    train = (_tokens(reviews).withColumn("label", rating_label().cast("double"))
             .where(F.col("label").isNotNull() & (F.size("tokens") > 0)))
    return classifier_pipeline().fit(train)


def score_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``review_id, label, p_positive`` for every review; NULL or empty text still gets a score."""
    scored = model.transform(_tokens(reviews))
    return scored.select("review_id", rating_label().alias("label"),
                         vector_to_array("probability")[1].alias("p_positive"))


def review_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the classifier on star-labelled reviews, save it and score every review."""
    out = output_folder(spark, "review_sentiment_classifier", folder)
    reviews = reviews_of(spark, folder).select("review_id", "rating", "review_text")
    model = fit_sentiment_classifier(reviews)
    model.write().overwrite().save(f"{out}/model")
    return score_sentiment(model, reviews)


# ---------------------------------------------------------------- recurring phrases

def rating_group(rating: str = "rating") -> F.Column:
    r = F.col(rating)
    return F.when(r >= 4, "positive").when(r <= 2, "negative").when(r == 3, "mixed").otherwise("unrated")


def feedback_phrases(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Recurring two-word phrases (stop words removed) per rating group.

    ``rating_group, rank, phrase, n_reviews, review_share``: the ``k`` phrases
    found in the most reviews of the group (each review counts a phrase once). Counting is a
    distributed group-by on (group, phrase) with map-side partial counts; the
    top-``k`` per group is a window group limit.
    """
    toks = reviews.select("review_id", rating_group().alias("rating_group"), words("review_text").alias("tokens"))
    kept = StopWordsRemover(inputCol="tokens", outputCol="content").transform(toks)
    grams = NGram(n=2, inputCol="content", outputCol="grams").transform(kept)
    per_review = grams.select("review_id", "rating_group", F.explode(F.array_distinct("grams")).alias("phrase"))
    counts = per_review.groupBy("rating_group", "phrase").agg(F.count(F.lit(1)).alias("n_reviews"))
    sizes = reviews.groupBy(rating_group().alias("rating_group")).agg(F.count(F.lit(1)).alias("group_reviews"))
    w = Window.partitionBy("rating_group").orderBy(F.desc("n_reviews"), F.asc("phrase"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(sizes, "rating_group")
            .select("rating_group", F.col("rank").cast("int"), "phrase", "n_reviews",
                    (F.col("n_reviews") / F.col("group_reviews")).alias("review_share")))


def review_feedback_topics(spark: SparkSession, folder: str) -> DataFrame:
    return feedback_phrases(reviews_of(spark, folder))
