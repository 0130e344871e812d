"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in at most two bits.

Candidates come from a pigeonring filter. A fingerprint is a ring of eight
segments of eight bits. If two fingerprints differ in two bits at most, then
some start on the ring exists from which *every* chain of consecutive segments
stays within its share of the difference: chains of up to three segments differ
nowhere, chains of up to seven in one bit, the whole ring in two. The first
condition is an equality on 24 bits and so a join key; the second prunes what
the key brings together before the full distance is counted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import checkpoint_root, ship_package

#: Fingerprints link at this many differing bits or fewer.
MAX_BITS = 2
SEGMENTS = 8
#: Members of a ring key up to which all of them are compared with each other.
CROWDED = 64
SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included, as an unsigned number.

    Words are separated by ASCII white space, A-Z count as lower case. Fewer words
    than a shingle takes are one shingle; a null text or one without words gives 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words), np.int64)
    np.cumsum([len(w) + 1 for w in words[:-1]], out=starts[1:])
    ends = np.append(starts[1:], len(joined) + 1) - 1
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[:count].tolist(), ends[-count:].tolist(), strict=True)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for at in range(0, count, 4096):
        bits = np.unpackbits(hashes[at:at + 4096].astype(">u8").view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def simhash_column(text: str | Column, shingle_words: int = 3) -> Column:
    """``simhash`` of a column, as a signed 64-bit number with the same bits."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return fingerprint(text)


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` that connect exactly those of the distinct ``fingerprint`` values that
    differ in at most ``MAX_BITS`` bits, directly or through others.

    Where more than ``CROWDED`` fingerprints share a ring key, comparing all pairs
    would grow with the square of the group. Those members meet on neighbours
    instead: each emits itself and the 64 values one bit away, and two
    fingerprints are at most two bits apart exactly when they share one of these
    values. A value has at most 65 members, so the groups stay small.
    """
    turned = F.expr(f"explode(transform(sequence(0, {SEGMENTS - 1}), i -> struct(i as start, "
                    "shiftleft(fingerprint, i * 8) | if(i = 0, 0L, shiftrightunsigned(fingerprint, 64 - i * 8)) "
                    "as ring)))")
    keyed = (fingerprints.select("fingerprint", turned.alias("t"))
             .select("fingerprint", (F.shiftrightunsigned("t.ring", 40) * SEGMENTS + F.col("t.start")).alias("key"),
                     F.col("t.ring").alias("ring")))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
    few, many = sizes.where(f"members <= {CROWDED}"), sizes.where(f"members > {CROWDED}")

    sparse = keyed.join(few.select("key"), "key")
    apart = F.expr("a.ring ^ b.ring")
    pairs = (sparse.alias("a").join(sparse.alias("b"), F.expr("a.key = b.key and a.fingerprint < b.fingerprint")
                                    & (F.bit_count(F.shiftrightunsigned(apart, 8)) <= MAX_BITS - 1)
                                    & (F.bit_count(apart) <= MAX_BITS))
             .select(F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst")))

    crowd = keyed.join(many.select("key"), "key", "left_semi").select("fingerprint").distinct()
    around = F.expr("explode(concat(array(fingerprint), transform(sequence(0, 63), "
                    "i -> fingerprint ^ shiftleft(1L, i))))")
    shared = (crowd.select("fingerprint", around.alias("value")).groupBy("value")
              .agg(F.collect_set("fingerprint").alias("members")).where("size(members) > 1")
              .select(F.array_min("members").alias("src"), F.explode("members").alias("dst")).where("src <> dst"))
    return pairs.union(shared).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The group of every row of ``docs(doc_id, text)``:
    ``(doc_id, text_hash, fingerprint, group_fingerprint, component_id)``.

    ``group_fingerprint`` names the group. ``component_id`` is the smallest ``doc_id``
    reachable over links, the row's own included, and null if none of them has an id.
    Repeated rows come back as often as they are there; null and empty texts have
    fingerprint 0 and link like any other. Only distinct fingerprints are compared,
    so copies of a text cost one row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    marked = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         simhash_column("text", shingle_words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(close_fingerprints(distinct))
    named = (distinct.join(linked, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group_fingerprint"))
             .checkpoint())
    lowest = named.groupBy("group_fingerprint").agg(F.min("first_id").alias("component_id"))
    groups = named.drop("first_id").join(lowest, "group_fingerprint")
    return (marked.join(groups, "fingerprint")
            .select("doc_id", "text_hash", "fingerprint", "group_fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without an id come after all others, and a repeated row stays once. Every
    column is kept as it is.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")))
    kept = (near_duplicate_groups(docs, shingle_words).groupBy("group_fingerprint").agg(first.alias("first"))
            .select("first.id", "first.hash"))
    same = (F.col("docs.doc_id").eqNullSafe(F.col("kept.id"))
            & (F.xxhash64(F.col("docs.text")) == F.col("kept.hash")))
    return (docs.alias("docs").join(kept.alias("kept"), same, "left_semi")
            .dropDuplicates(["doc_id", "text"]))
