"""Cutting a corpus into shards of nearly equal bytes by sampled splitters.

Records are ordered by the hash of their text. A sample drawn in proportion to
record size gives quantile boundaries that cut this order into many small ranges
of about equal bytes; ranges that still come out overfull (one text copied very
often) are subdivided. The ranges are then dealt to the shards, largest first, each
to the lightest shard. Copies of a text stay in one shard unless their range was
overfull.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, ship_package, work_dir

#: Sampled keys for each range that is to be cut.
SAMPLES = 20
#: Ranges for each shard, and bytes for which one more range is cut.
RANGES_PER_SHARD = 64
RANGE_BYTES = 1 << 30


def splitters(records: DataFrame, total: int, ranges: int, seed: int) -> list[int]:
    """Boundaries that cut the ``key`` order of ``records(row, key, size)`` into about equal sizes.

    A row is drawn as often as its size covers steps of ``total / (ranges * SAMPLES)``,
    rounded by a seeded draw, so about ``ranges * SAMPLES`` keys reach the driver,
    whatever the number of rows.
    """
    step = max(1.0, total / (ranges * SAMPLES))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "row"), 11) * F.lit(2.0 ** -53)
    drawn = (records.select("key", F.floor(F.col("size") / step + chance).alias("times")).where("times > 0")
             .groupBy("key").agg(F.sum("times").alias("times")).toPandas().sort_values("key"))
    if drawn.empty:
        return []
    upto = drawn["times"].cumsum().to_numpy()
    at = np.searchsorted(upto, upto[-1] * np.arange(1, ranges) / ranges)
    return sorted(set(drawn["key"].to_numpy()[at].tolist()))


def deal(pieces: pd.DataFrame, shards: int) -> pd.DataFrame:
    """``pieces(bytes, rows)`` with their ``shard`` and the ``first`` slot each takes in it."""
    pieces = pieces.sort_values(["bytes", "span", "part"], ascending=[False, True, True]).reset_index(drop=True)
    load = [(0, s) for s in range(shards)]
    filled = [0] * shards
    placed = []
    for size, rows in zip(pieces["bytes"].tolist(), pieces["rows"].tolist(), strict=True):
        taken, shard = heapq.heappop(load)
        heapq.heappush(load, (taken + size, shard))
        placed.append((shard, filled[shard]))
        filled[shard] += rows
    return pieces.assign(shard=[s for s, _ in placed], first=[f for _, f in placed])


def shard_records(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in a shard).

    ``size`` is the UTF-8 length of the text plus 1 (a null text: 1). Columns of
    these names in ``docs`` are replaced. Repeated rows are records of their own. An
    empty table stays empty. The rows are written once to the session's shared
    folder, so that counts and positions come from the same copy.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    kept = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    folder = work_dir(spark, "shards")
    docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record"), F.col("doc_id").alias("id"),
                F.xxhash64("text").alias("key"), F.monotonically_increasing_id().alias("row"),
                (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")).write.parquet(folder)
    records = spark.read.parquet(folder)

    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD + total // RANGE_BYTES
    bounds = np.array(splitters(records, total, ranges, seed), np.int64)

    @F.pandas_udf("int")
    def span_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), "left").astype("int32"))

    spanned = records.withColumn("span", span_of("key"))
    full = total / ranges
    parts = (spanned.groupBy("span").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") > 2 * full).select(F.col("span").alias("overfull"),
                                                      F.ceil(F.col("bytes") / full).alias("parts")))
    cut = (spanned.join(F.broadcast(parts), F.col("span") == F.col("overfull"), "left")
           .withColumn("part", F.coalesce(F.pmod(F.xxhash64("id", "row"), "parts"), F.lit(0))))
    pieces = cut.groupBy("span", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    if pieces.empty:
        dealt = spark.createDataFrame([], "span int, part long, shard int, first long")
    else:
        dealt = spark.createDataFrame(deal(pieces, shards)[["span", "part", "shard", "first"]],
                                      "span int, part long, shard int, first long")
    place = F.row_number().over(Window.partitionBy("span", "part").orderBy("key", "id", "row")) - 1
    return (cut.withColumn("place", place).join(F.broadcast(dealt), ["span", "part"])
            .select("record.*", "size", "shard", (F.col("first") + F.col("place")).alias("slot")))
