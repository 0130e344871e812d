"""From raw documents to shards ready for training, stage by stage.

``STAGES`` names the stages in order. Each is a function ``(spark, docs, sf_dir)``
that works on what the stage before it kept; ``run`` writes every stage's result
to the session's shared folder and hands it on. ``sf_dir`` is the folder of the
tables the documents belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, language, mixing, near_duplicates, reports, sharding
from quarry.session import work_dir
from quarry.sources.tables import read_table


#: Probability that a document's language needs.
LEAST_SURE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in which no language is likelier than all others together.

    A table that is nothing but such documents, or has no labelled one, stays whole
    only as far as its texts have letters.
    """
    network = language.train(docs.where(~reports.held_out()))
    if not network.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    known = language.language_column("text", network)
    language.ship_package(spark)
    return docs.where((known["lang"] != language.UNKNOWN) & (known["score"] >= LEAST_SURE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints lie within two bits."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    return decontamination.drop_leaks(docs, reports.benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents until the sources meet their target weights. All their columns stay as they are."""
    whole = docs.select("doc_id", "text", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    return mixing.repeat_rows(mixing.mix_sources(whole, **reports.MIX)).select("document.*")


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in one of the shards."""
    return sharding.shard_records(docs, reports.SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result has ``size``, ``shard`` and ``slot`` added."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
