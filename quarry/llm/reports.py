"""The text operators applied to a folder of tables: one function ``(spark, folder) -> DataFrame`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (collocations, decontamination, language, mixing, near_duplicates, personal_data, quality, sharding,
                        toxicity)
from quarry.llm.sampling import text_draw
from quarry.sources.tables import read_table

#: Sources weigh these in turn, share this part of all words, and are repeated this often at most.
MIX = {"weights": [5.0, 2.0, 1.0], "share": 1.5, "max_epochs": 2.0}
SHARDS = 8


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), **MIX)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, for shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "text")
    return sharding.shard_records(marked, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by a checksum of their id, from which no model learns."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality; 0.3 or more counts as good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.train(docs, docs.where(~held_out()).withColumn("draw", text_draw()).join(labels, "doc_id"), draw="draw")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_column("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, as a network trained on the labelled ones reads it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = language.train(docs.where(~held_out()))
    return language.identify_languages(docs, network).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark texts as question and answer: the last sentence answers, if there is more than one."""
    two = r"^(?s)(.*[.?!])\s+(\S.*?)\s*$"
    return read_table(spark, folder, "benchmark").select(
        "item_id", F.when(F.col("text").rlike(two), F.regexp_extract("text", two, 1)).otherwise(F.col("text")).alias("question"),
        F.when(F.col("text").rlike(two), F.regexp_extract("text", two, 2)).alias("answer"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents repeat."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), benchmark_items(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, cards and phone numbers, with a digest of the proven spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.spans_column("text", personal_data.train(docs)).alias("found"))
    proven = F.filter("found", lambda s: s["kind"].isin(*personal_data.KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
              for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(proven), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is toxic; 0.5 or more counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.where(~held_out()), labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_column("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))
