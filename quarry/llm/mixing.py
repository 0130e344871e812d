"""Mixing sources to target weights: repeat some documents, thin out others.

Targets come from capped water-filling. Every source asks for its share of the
mix by weight; no source gives more than ``max_epochs`` times its size, and what a
clamped source cannot give is shared among the others by weight, until none asks
for more than it can give. Within a source every document is taken a whole number
of times, and a seeded draw picks the documents taken once more, so that the
source meets its target to within half a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: Draws are whole numbers of this many bits; their leading bits name one of 1024 bins.
DRAW_BITS = 40
BIN_BITS = 10
#: Sources up to which their targets are sent to every task; the documents of more sources are joined by a shuffle.
SENT_SOURCES = 100_000


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources(source, ...)`` with a ``weight``: the given weights in turn, by source name, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                     (rank % len(weights) + 1).cast("int")).cast("double"))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources(source, source_size, weight)`` with their ``target`` sizes.

    The targets add up to ``share`` times all sizes, or to what the sources can give
    at ``max_epochs`` if that is less. In order of the level at which they clamp, a
    source is clamped as long as the level that shares the rest among it and all
    later ones lies above its own.
    """
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    levels = (sources.withColumn("full_at", limit / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) * share
                                    - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                          / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(Window.partitionBy())
    filled = F.least(limit, F.coalesce(level["level"] * F.col("weight"), limit))
    return levels.select("source", "source_size", filled.alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """Every row of ``docs(doc_id, text, source)`` with its part in the mix:
    ``size`` (words), ``source_size``, ``target`` (of its source) and ``times`` it is taken.

    Weights go to the sources in turn, by name, null last: a null source is a source
    like any other. The draw depends on the seed, ``doc_id`` and text alone, so a
    rerun takes the same documents; rows that repeat both share their draw. Rows
    without words count as size 0. Columns of these names in ``docs`` are replaced.
    An empty table stays empty.

    Sizes are summed per source and bin of draws, then per draw within the one bin
    where a source reaches its target, so neither a large source nor a long
    document meets a single task.
    """
    checkpoint_root(docs.sparkSession)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS)
    bin_of = F.shiftright("draw", DRAW_BITS - BIN_BITS)
    drawn = docs.select("source", word_count("text").alias("size"), draw.alias("draw")).checkpoint()
    bins = drawn.groupBy("source", bin_of.alias("bin")).agg(F.sum("size").alias("size")).checkpoint()
    totals = bins.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = fill_targets(cyclic_weights(totals, weights), share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (targets.withColumn("whole", F.floor(epochs))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
               .withColumnRenamed("source", "name").checkpoint())

    named = F.col("source").eqNullSafe(F.col("name"))
    by_bin = Window.partitionBy("source").orderBy("bin")
    edge = (bins.withColumn("upto", F.sum("size").over(by_bin)).join(targets, named)
            .where("upto > rest").groupBy("source")
            .agg(F.min(F.struct("bin", (F.col("rest") - F.col("upto") + F.col("size")).alias("need"))).alias("edge"))
            .select(F.col("source").alias("at"), "edge.bin", "edge.need").checkpoint())
    within = (drawn.join(edge, F.col("source").eqNullSafe(F.col("at")) & (bin_of == F.col("bin")))
              .groupBy("source", "draw", "need").agg(F.sum("size").alias("size")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    last = (within.withColumn("middle", upto - F.col("size") / 2).where("middle <= need and need > 0")
            .groupBy(F.col("source").alias("of")).agg(F.max("draw").alias("last")))
    cuts = (targets.join(edge, F.col("name").eqNullSafe(F.col("at")), "left")
            .join(last, F.col("name").eqNullSafe(F.col("of")), "left")
            .select("name", "source_size", "target", "whole",
                    F.coalesce("last", F.shiftleft("bin", DRAW_BITS - BIN_BITS) - 1, F.lit(-1)).alias("cut"))
            .checkpoint())
    cuts = F.broadcast(cuts) if cuts.count() <= SENT_SOURCES else cuts

    kept = [F.col(f"docs.`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "times")]
    mark = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("docs.doc_id"), F.col("docs.text")), 64 - DRAW_BITS)
    return (docs.alias("docs").join(cuts.alias("cuts"), F.col("docs.source").eqNullSafe(F.col("cuts.name")))
            .select(*kept, word_count(F.col("docs.text")).alias("size"), "cuts.source_size", "cuts.target",
                    (F.col("cuts.whole") + (mark <= F.col("cuts.cut")).cast("long")).alias("times")))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of ``mix_sources`` as many times as it is taken, numbered by ``epoch``.

    Another column of that name is replaced.
    """
    return mixed.where("times > 0").select(
        *(f"`{c}`" for c in mixed.columns if c != "epoch"), F.explode(F.expr("sequence(1L, times)")).alias("epoch"))
