"""The corpus pipeline, from documents to shards."""

from __future__ import annotations

import re

import corpus_pipeline


def test_documents_keep_their_columns_in_the_mix(spark, tiny):
    docs = spark.createDataFrame([(n, "some words here", "ab"[n % 2], n, -n, f"t{n}", n * 2, n * 3) for n in range(40)],
                                 "doc_id long, text string, source string, size long, target long, times string, epoch long, source_size long")
    mixed = corpus_pipeline.mix_sources(spark, docs, tiny)
    assert mixed.columns == docs.columns
    assert mixed.count() > 40 and mixed.distinct().exceptAll(docs).isEmpty()


def test_all_stages_over_documents_with_nulls_and_copies(spark, odd):
    docs = {row["doc_id"]: row for row in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = corpus_pipeline.run(spark, odd).collect()
    assert {"doc_id", "text", "lang", "source", "n_chars", "size", "shard", "slot"} <= set(found[0].asDict())
    taken = {row["doc_id"] for row in found}
    assert all(re.search(r"[^\W\d_]", docs[doc]["text"]) for doc in taken)
    texts = [docs[doc]["text"] for doc in taken]
    assert len(set(texts)) == len(texts)
    for shard in {row["shard"] for row in found}:
        slots = sorted(row["slot"] for row in found if row["shard"] == shard)
        assert slots == list(range(len(slots)))
