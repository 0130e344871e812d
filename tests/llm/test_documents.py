"""Near-duplicates, mixing, sharding and signatures against brute force on small hand-made tables."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import reports
from quarry.llm.components import connected_components
from quarry.llm.fingerprints import likeness, signatures
from quarry.llm.mixing import cyclic_weights, fill_targets, mix_sources, repeat_rows
from quarry.llm.near_duplicates import close_fingerprints, drop_near_duplicates, near_duplicate_groups
from quarry.llm.sharding import shard_records

SCHEMA = "doc_id long, text string, source string, size string, fingerprint int"
STORY = "the quick brown fox jumps over the lazy dog near the old river bank at dawn"
#: Nulls in every column, white space, repeated rows, copies in other case, a long text, and clashing column names.
ROWS = [(1, STORY, "a", "x", 1), (2, STORY.upper(), "a", None, 2), (3, STORY, None, "x", 3), (4, None, "b", "x", 4),
        (5, "", "b", "x", 5), (6, " \n\t", "c", "x", 6), (7, "one", "c", "x", 7), (7, "one", "c", "x", 7),
        (None, "no name here", "d", "x", 8), (None, None, None, None, None), (8, "many words " * 20_000, "d", "x", 9),
        (9, "é ü ñ 漢字 🙂", "e", "x", 10)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def simhash(text: str | None, size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42)
              for i in range(max(1, len(words) - size + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked) -> dict:
    """The smallest node that each node reaches, by repeated search."""
    lowest = {}
    for node in sorted(nodes):
        stack = [node] if node not in lowest else []
        while stack:
            one = stack.pop()
            if one not in lowest:
                lowest[one] = node
                stack += [o for o in nodes if o not in lowest and linked(one, o)]
    return lowest


def test_components_of_chains_hubs_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201)] * 2
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_close_fingerprints_link_exactly_what_is_two_bits_apart(spark):
    crowd = [0x5A5A << 40 | 1 << i | 1 << j for i in range(20) for j in range(i, 20)]
    lone = [(i * 0x9E3779B97F4A7C15) % (1 << 64) for i in range(200)]
    near = [v ^ (1 << (v % 64)) ^ (1 << (v % 61)) for v in lone[:50]] + [v ^ 0b111 for v in lone[50:80]]
    values = {v - (1 << 64) if v >> 63 else v for v in crowd + lone + near}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = connected_components(close_fingerprints(table))
    found = {v: v for v in values} | {r.node: r.component for r in links.collect()}
    assert found == components(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)


def test_near_duplicate_groups_match_brute_force(docs, nothing):
    found = near_duplicate_groups(docs)
    marks = [(d, simhash(t)) for d, t, *_ in ROWS]
    lowest = components({m for _, m in marks}, lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for doc, mark in marks:
        if doc is not None:
            first[lowest[mark]] = min(doc, first.get(lowest[mark], doc))
    want = Counter((d, m, first.get(lowest[m])) for d, m in marks)
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found.collect()) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(
        [i for i in first.values()] + [0] * (len(set(lowest.values())) - len(first)))
    assert drop_near_duplicates(nothing).count() == 0


def test_targets_fill_up_and_clamp(spark):
    sizes = {"a": 10, "b": 1000, "c": 300, None: 50}
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in fill_targets(cyclic_weights(sources, [5.0, 2.0, 1.0]), 1.5, 2.0).collect()}
    weights, left, want = {"a": 5, "b": 2, "c": 1, None: 5}, 1.5 * 1360, {}
    while True:  # clamp, share the rest again, until nothing is above its limit
        level = left / sum(weights[s] for s in sizes if s not in want)
        above = [s for s in sizes if s not in want and level * weights[s] > 2 * sizes[s]]
        if not above:
            break
        for s in above:
            want[s] = 2.0 * sizes[s]
            left -= want[s]
    want |= {s: level * weights[s] for s in sizes if s not in want}
    assert got == pytest.approx(want)


def test_mix_meets_targets_and_repeats(spark, docs, nothing):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.array_repeat(F.lit("word"), 5), "id").alias("text"),
                                    F.when(F.col("id") % 3 > 0, "large").otherwise(F.concat(F.lit("s"), F.col("id") % 4)).alias("source"))
    mixed = mix_sources(many, [5.0, 2.0, 1.0], 1.5, 2.0)
    per_source = mixed.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("all"),
                                             F.sum(F.col("size") * F.col("times")).alias("taken"), F.sum("size").alias("size"))
    for row in per_source.collect():
        assert row.all == row.size and abs(row.taken - row.target) <= 3.5 and row.taken <= 2 * row.size
    again = mix_sources(many.repartition(5), [5.0, 2.0, 1.0], 1.5, 2.0)
    assert mixed.select("doc_id", "times").exceptAll(again.select("doc_id", "times")).count() == 0
    odd = mix_sources(docs, [5.0, 2.0, 1.0], 1.5, 2.0)
    assert odd.count() == len(ROWS) and odd.where("times > 2 and size > 0").count() == 0
    assert repeat_rows(odd).count() == odd.agg(F.sum("times")).first()[0]
    assert mix_sources(nothing, [1.0], 1.5, 2.0).count() == 0


def test_shards_are_even_and_slots_gapless(spark, docs, nothing):
    copies = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the same text over and over")
                                      .otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    shards = shard_records(copies, 8).groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.countDistinct("slot").alias("slots"),
        F.max("slot").alias("last")).collect()
    assert len(shards) == 8 and all(s.rows == s.slots == s.last + 1 for s in shards)
    assert max(s.bytes for s in shards) < 1.02 * min(s.bytes for s in shards)
    odd = shard_records(docs, 3).collect()
    assert sorted(r["size"] for r in odd) == sorted(len((t or "").encode()) + 1 for _, t, *_ in ROWS)
    assert shard_records(nothing, 3).count() == 0


def test_signatures_collide_like_the_weighted_overlap(spark):
    pairs = [("a a a b c d", "a b b c e f"), (STORY, STORY + " " + STORY), ("x y z", "p q r"), (None, " \n")]
    rows = [(n, side, text) for n, pair in enumerate(pairs) for side, text in enumerate(pair)]
    signed = signatures(spark.createDataFrame(rows, "n int, side int, text string"), ["n", "side"], samples=400)
    both = signed.groupBy("n").agg(F.min_by("signature", "side").alias("one"), F.max_by("signature", "side").alias("other"))
    found = {r.n: r.near for r in both.select("n", likeness("one", "other").alias("near")).collect()}
    for n, (one, other) in enumerate(pairs[:3]):
        a, b = Counter(one.split()), Counter(other.split())
        assert found[n] == pytest.approx((a & b).total() / (a | b).total(), abs=0.1)
    assert found[3] == 1.0


def test_reports_cover_all_documents(spark, odd):
    for report in (reports.document_groups, reports.source_mix, reports.document_shards):
        assert report(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
