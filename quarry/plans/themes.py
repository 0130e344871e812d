"""Themes of customer reviews, learned from their words alone."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import words
from quarry.plans.reviews import reviews_of
from quarry.plans.sales_quality import output_folder
from quarry.session import checkpoint_root, ship_package

THEMES = 10
#: Different words that themes are learned from, the most frequent first.
VOCABULARY = 1 << 16
#: Times that all reviews are gone through to learn themes.
PASSES = 40
#: Strength that each theme has in a review, and each word in a theme, before any word is counted.
PRIOR = 0.1
#: The themes of a review are found once their strengths change by no more than this on average.
SETTLED = 1e-3
#: Different words of neighbouring reviews that are worked on at once; they fit the processor's cache.
TOGETHER = 10_000


class ThemeModel(NamedTuple):
    """``weigher`` counts and weighs the words of a bag; ``strengths`` has a row per word and a column per theme."""

    weigher: PipelineModel
    strengths: np.ndarray

    @property
    def vocabulary(self) -> list[str]:
        return self.weigher.stages[0].vocabulary

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weigher to ``folder/weigher`` and ``word, strengths`` to ``folder/strengths``."""
        self.weigher.write().overwrite().save(f"{folder}/weigher")
        rows = pa.table({"word": self.vocabulary, "strengths": self.strengths.tolist()})
        spark.createDataFrame(rows).write.mode("overwrite").parquet(f"{folder}/strengths")


def word_bags(reviews: DataFrame) -> DataFrame:
    """``review_id, rating, bag`` with the sorted words of each review; NULL without words."""
    bag = F.sort_array(words("review_text"))
    return reviews.select("review_id", "rating", bag.alias("bag")).withColumn("bag", F.when(F.size("bag") > 0, F.col("bag")))


def weighted_words(weigher: PipelineModel, bags: DataFrame) -> DataFrame:
    """``words, weights`` added to ``bags``: the place of each different word in the vocabulary, and its weight."""
    vector = F.unwrap_udt("weights")
    return weigher.transform(bags).select(*bags.columns, vector["indices"].alias("words"), vector["values"].alias("weights"))


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """The exponential of the digamma function, right to five digits for ``x`` of 0.1 and more."""
    y = x + 3.5
    return (y + 1 / (24 * y) - 37 / (5760 * y ** 3)) * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2) - 1 / (x + 3))


def word_odds(strengths: np.ndarray) -> np.ndarray:
    """How likely each theme is to use each word."""
    return exp_digamma(strengths) / exp_digamma(strengths.sum(axis=0))


def neighbours(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words, weights and number of words of neighbouring reviews, about ``TOGETHER`` words at a time."""
    sizes = batch.column("words").value_lengths().to_numpy()
    places, weights = (batch.column(name).flatten().to_numpy() for name in ("words", "weights"))
    ends = np.cumsum(sizes)
    cuts = np.unique(np.searchsorted(ends, np.arange(TOGETHER, len(places), TOGETHER)) + 1)
    at = ends[cuts - 1]
    yield from zip(np.split(places, at), np.split(weights, at), np.split(sizes, cuts))


def mixtures(odds: np.ndarray, weights: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The strength of each theme in each review, by variational inference for all reviews at once.

    ``odds`` and ``weights`` have a row per word, review after review; ``sizes`` has the
    words of each review. Reviews that have settled are left out of further rounds.
    """
    found = np.full((len(sizes), odds.shape[1]), PRIOR)
    unsettled, sizes = np.flatnonzero(sizes), sizes[sizes > 0]
    strengths = np.ones((len(unsettled), odds.shape[1]))
    while len(unsettled):
        before, shares = strengths, exp_digamma(strengths)
        scale = weights / np.einsum("ij,ij->i", odds, np.repeat(shares, sizes, axis=0))
        strengths = PRIOR + shares * np.add.reduceat(odds * scale[:, None], np.cumsum(sizes) - sizes, axis=0)
        moving = np.abs(strengths - before).mean(axis=1) > SETTLED
        if moving.mean() < 0.8:
            found[unsettled] = strengths
            kept = np.repeat(moving, sizes)
            odds, weights, sizes, unsettled, strengths = odds[kept], weights[kept], sizes[moving], unsettled[moving], strengths[moving]
    return found


def add_up_themes(odds: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, strengths``: the weight of each word in the reviews of a task, shared out among the themes."""
    sums = np.zeros_like(odds.value)
    for batch in batches:
        for places, weights, sizes in neighbours(batch):
            likely = odds.value[places]
            parts = likely * np.repeat(exp_digamma(mixtures(likely, weights, sizes)), sizes, axis=0)
            parts *= (weights / parts.sum(axis=1))[:, None]
            for theme, part in enumerate(parts.T):
                sums[:, theme] += np.bincount(places, part, len(sums))
    used = np.flatnonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_pydict({"word": pa.array(used, pa.int32())} | {f"theme{n}": part[used] for n, part in enumerate(sums.T)})


def fit_themes(bags: DataFrame, themes: int = THEMES, seed: int = 7, passes: int = PASSES) -> ThemeModel:
    """A topic model (latent Dirichlet allocation) of ``bags(bag)``.

    Words that most reviews share weigh little, so they make no theme of their own. Each
    pass goes through all reviews, and the themes are then set anew from the sums of all tasks.
    """
    spark = bags.sparkSession
    ship_package(spark)
    weigher = Pipeline(stages=[CountVectorizer(inputCol="bag", outputCol="counts", vocabSize=VOCABULARY),
                               IDF(inputCol="counts", outputCol="weights")]).fit(bags)
    tasks = max(bags.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    weighted = weighted_words(weigher, bags).select("words", "weights").repartition(tasks).persist()
    names = [f"theme{n}" for n in range(themes)]
    strengths = np.random.default_rng(seed).gamma(100, 0.01, (len(weigher.stages[0].vocabulary), themes))
    for _ in range(passes):
        odds = spark.sparkContext.broadcast(word_odds(strengths))
        parts = weighted.mapInArrow(partial(add_up_themes, odds), ", ".join(["word int", *(f"{name} double" for name in names)]))
        sums = parts.groupBy("word").agg(*(F.sum(name).alias(name) for name in names)).toPandas()
        strengths = np.full_like(strengths, PRIOR)
        strengths[sums["word"]] += sums[names]
        odds.destroy()
    weighted.unpersist()
    return ThemeModel(weigher, strengths)


def score_themes(odds: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``theme, weight`` in place of the weighted words of each batch."""
    for batch in batches:
        found = np.concatenate([mixtures(odds.value[places], weights, sizes) for places, weights, sizes in neighbours(batch)])
        strongest = pa.array(found.argmax(axis=1), pa.int32())
        rest = batch.drop_columns(["words", "weights"])
        yield rest.append_column("theme", strongest).append_column("weight", pa.array(found.max(axis=1) / found.sum(axis=1)))


def strongest_theme(model: ThemeModel, bags: DataFrame) -> DataFrame:
    """``theme`` and ``weight`` added to ``bags``: the strongest theme of each, and its share."""
    spark = bags.sparkSession
    ship_package(spark)
    odds = spark.sparkContext.broadcast(word_odds(model.strengths))
    columns = T.StructType([*bags.schema, T.StructField("theme", T.IntegerType()), T.StructField("weight", T.DoubleType())])
    return weighted_words(model.weigher, bags).mapInArrow(partial(score_themes, odds), columns)


def theme_words(model: ThemeModel, spark: SparkSession, most: int = 10) -> DataFrame:
    """``theme, rank, word, weight``: the words that mark a theme most."""
    vocabulary, shares = model.vocabulary, model.strengths / model.strengths.sum(axis=0)
    rows = [(theme, rank, vocabulary[word], float(share[word])) for theme, share in enumerate(shares.T)
            for rank, word in enumerate(np.argsort(-share, kind="stable")[:most].tolist(), 1)]
    return spark.createDataFrame(rows, "theme int, rank int, word string, weight double")


def review_themes(spark: SparkSession, folder: str) -> DataFrame:
    """The theme of every review; saves the model, each theme's words, and its reviews and mean rating.

    Reviews with the same words share one bag, which is scored once.
    """
    out = output_folder(spark, "review_themes", folder)
    checkpoint_root(spark)
    reviews = word_bags(reviews_of(spark, folder)).checkpoint()
    bags = reviews.where("bag is not null").select("bag")
    if bags.isEmpty():
        return reviews.select("review_id", F.lit(None).cast("int").alias("theme"), F.lit(None).cast("double").alias("weight"))
    model = fit_themes(bags)
    model.save(spark, f"{out}/model")
    theme_words(model, spark).write.mode("overwrite").parquet(f"{out}/words")
    found = reviews.join(strongest_theme(model, bags.distinct()), "bag", "left").select("review_id", "rating", "theme", "weight")
    found.write.mode("overwrite").parquet(f"{out}/reviews")
    found = spark.read.parquet(f"{out}/reviews")
    found.groupBy("theme").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("mean_rating")).write.mode(
        "overwrite").parquet(f"{out}/themes")
    return found.select("review_id", "theme", "weight")
