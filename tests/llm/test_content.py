"""Language, quality, personal data, benchmark leaks, URL rules and archive fixity."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import language, personal_data, quality, reports
from quarry.llm.decontamination import ItemIndex, drop_leaks, find_leaks
from quarry.llm.fixity import damaged_records, warc_record
from quarry.llm.sampling import bounded_sample
from quarry.llm.url_rules import Rule, declared_links, judge_urls


def test_samples_are_full_however_often_texts_repeat(spark):
    copies = spark.range(40_000).select(F.concat(F.lit("text "), F.col("id") % 40).alias("text"))
    assert [bounded_sample(copies, most).distinct().count() for most in (10, 100)] == [10, 40]


def test_samples_do_not_depend_on_the_order_of_copies(spark):
    rows = [("a", 1, "x"), ("a", 0, "y"), ("b", 1, "z"), (None, None, None)]
    for some in (rows, rows[::-1], []):
        docs = spark.createDataFrame(some, "text string, quality int, draw string").coalesce(1)
        found = {tuple(row) for row in bounded_sample(docs, 5).collect()}
        assert found == ({("a", 0, "x"), ("b", 1, "z"), (None, None, None)} if some else set())


def test_languages_of_held_out_texts(spark, tiny, odd):
    for folder in (tiny, odd):
        found = reports.document_languages(spark, folder).join(
            spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
        known = found.where("held_out and lang is not null and text is not null")
        assert known.where("lang = lang_pred").count() >= 0.95 * known.count()
        assert found.where("text is null and lang_pred <> 'und'").count() == 0


def test_rare_languages_are_learned_from_large_tables(spark):
    docs = spark.range(20_000).select(F.when(F.col("id") == 7, "rare").otherwise("common").alias("lang"),
                                      F.concat(F.lit("text "), "id").alias("text"))
    assert language.train(docs, max_texts=10).languages == ["common", "rare"]


def test_texts_without_letters_or_training_have_no_language(spark):
    docs = spark.createDataFrame([(None, "en"), ("", "en"), ("12 !?", None)], "text string, lang string")
    network = language.train(docs)
    assert {r.lang_pred for r in language.identify_languages(docs, network).collect()} == {language.UNKNOWN}
    signs = spark.createDataFrame([("½ ² ① _ 7",), ("½ a",), ("字",)], "text string")
    network = language.ByteNetwork(["x", "y"])
    assert [r.lang_pred == language.UNKNOWN for r in language.identify_languages(signs, network).collect()] == [True, False, False]


def test_languages_are_learned_from_whole_texts(spark):
    """Made-up texts that differ only far behind their beginning."""
    same = "one two three four " * 1_500
    rows = [(f"{n} " + same + ending * 4_000, lang) for n in range(30) for lang, ending in (("a", "wug zop "), ("b", "fli kra "))]
    network = language.train(spark.createDataFrame(rows, "text string, lang string"))
    likely = network.read([b"wug zop wug zop " * 16, b"fli kra fli kra " * 16])
    assert likely.argmax(axis=1).tolist() == [0, 1] and likely.max(axis=1).min() > 0.9


def test_quality_ranks_held_out_texts(spark, odd):
    scored = reports.document_quality(spark, odd)
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    known = scored.where("held_out").join(spark.read.parquet(f"{odd}/labels.parquet"), "doc_id").where("quality is not null")
    rows = known.select("score", "quality").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.9


def test_quality_scores_do_not_depend_on_neighbours():
    vectors = np.random.default_rng(0).random((quality.BUCKETS, quality.DIMENSIONS + 1)).astype(np.float32)
    texts = ["one two three", None, "", "word " * 100_000, "one two three"]
    together = quality.pool(texts, vectors)
    assert np.allclose(together, np.concatenate([quality.pool([t], vectors) for t in texts]), atol=1e-4)
    assert not together[1:3].any()


#: Made-up addresses and numbers; the cards are public test numbers.
PERSONAL = ["write a@b.com_x@c.de or q@w.e.r, t@@u.v", "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.4", "x@y @a.b", "", None,
            "+1 (234) 555-1234, 4111 1111 1111 1111", "4111-1111-1111-1111-1", "1" * 5000, "+1.2.3+45 6789012"]


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    """The patterns as they are written down, without regard to speed."""
    text, spans = text or "", []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                          ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
                          ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and personal_data.luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                spans.append((kind, *m.span()))
    return spans


def test_patterns_match_their_plain_form():
    for text in PERSONAL:
        assert [(personal_data.KINDS[k], s, e) for k, s, e in personal_data.pattern_spans(text or "")] == plain_spans(text)


def test_linked_mentions_are_added_and_proven_spans_stay():
    # Two cards side by side are one number too long for the pattern; the numbers are made up for the test.
    texts = [f"word 4111111111111111 word {i}" for i in range(50)] + ["pay 4111111111111111 5500005555555559 now"]
    model = personal_data.SkipChainModel()
    model.fit(*personal_data.Graph(texts).situations())
    found = personal_data.find_spans(texts + PERSONAL, model)
    assert ("card_like", 4, 37) in found[50] or {("card_like", 4, 20), ("card_like", 21, 37)} <= set(found[50])
    for text, spans in zip(texts + PERSONAL, found, strict=True):
        assert [s for s in spans if not s[0].endswith("_like")] == plain_spans(text)


def test_proven_numbers_pull_distant_mentions_along():
    # The numbers are made up for the test; the card is a public test number.
    far = " and".join([" word"] * 200)
    texts = [f"call +1 (407) 555-77{i} or 12 of 300 from 1999 {far} 4111 1111 1111 1111 {far} 2024" for i in range(10, 60)]
    model = personal_data.SkipChainModel()
    model.fit(*personal_data.Graph(texts).situations())
    for proven, others in (("+1 (407) 555-7710", ["407-555-7710", "4075557710", "407 555 7710", "(407) 555-7710"]),
                           ("4111 1111 1111 1111", ["4111.1111.1111.1111", "4111/1111/1111/1111"])):
        for other in others:
            text = f"{proven} {far} {other} {far} 1999"
            added = [text[s:e] for k, s, e in personal_data.find_spans([text], model)[0] if k.endswith("_like")]
            assert added == [other]


def test_every_later_mention_is_reached():
    # The number is made up for the test.
    model = personal_data.SkipChainModel()
    model.fit(*personal_data.Graph([f"+140755577{i} word 12 word 1234567 word" for i in range(10, 60)]).situations())
    found = personal_data.find_spans(["+14075557710" + " word 407-555-7710" * 40], model)[0]
    assert [k for k, _, _ in found] == ["phone"] + ["phone_like"] * 40


def test_personal_data_is_learned_from_the_ends_of_long_texts(spark):
    # The numbers are made up for the test.
    texts = ["word " * 10_000 + f"+1 407 555 77{i} or 407-555-77{i}, not 12" for i in range(10, 40)]
    learned = personal_data.train(spark.createDataFrame([(text, 1) for text in texts * 2 + [None, ""]], "text string, n int"))
    whole = personal_data.SkipChainModel()
    whole.fit(*personal_data.Graph(texts).situations())
    assert np.allclose(learned.look, whole.look) and np.allclose(learned.pair, whole.pair)
    found = personal_data.find_spans([texts[0]], learned)[0]
    assert [kind for kind, _, _ in found] == ["phone", "phone_like"]
    nothing = personal_data.train(spark.createDataFrame([], "text string"))
    assert not nothing.look.any() and personal_data.find_spans(["12 34", None], nothing) == [[], []]


def test_messages_pass_until_they_settle():
    # Every token takes the label of its neighbour, the first one is a made-up address.
    model = personal_data.SkipChainModel()
    model.pair[0] = 8 * np.eye(len(personal_data.KINDS) + 1)
    beliefs = model.beliefs(personal_data.Graph(["a@b.com" + " 1" * 40, "", "12 34"]))
    assert (beliefs[:41].argmax(axis=1) == 1).all() and beliefs[40, 1] > 0.9
    assert np.allclose(beliefs[41:], 0.2)


ITEM = ("What does the miller carry over the narrow bridge on a market day?", "He carries two sacks of barley and a lamp.")


def test_leaks_need_question_and_answer(spark):
    filler = " ".join(f"filler{i}" for i in range(500))
    docs = spark.createDataFrame([
        (1, f"{filler} {ITEM[0]} {ITEM[1]} {filler}"), (2, f"{filler} {ITEM[0]}"), (3, f"{ITEM[1]}"), (4, None), (5, ""),
        (6, f"{ITEM[0].upper()}\n{ITEM[1].upper()}"), (7, filler), (7, filler)], "doc_id long, text string")
    items = spark.createDataFrame([(10, *ITEM), (10, *ITEM), (11, None, None), (None, "", ""),
                                   (12, "Other words entirely stand in this one?", None)],
                                  "item_id long, question string, answer string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(1, 10), (6, 10)]
    assert sorted(r.doc_id for r in drop_leaks(docs, items).collect()) == [2, 3, 4, 5, 7, 7]
    assert find_leaks(docs, items.limit(0)).count() == 0 and drop_leaks(docs, items.limit(0)).count() == 8


def test_block_max_search_retrieves_what_full_scoring_does():
    draw = np.random.default_rng(3)
    items = [(" ".join(f"w{n}" for n in draw.zipf(1.3, 20) % 300), None) for _ in range(150)]
    index = ItemIndex(items)
    for n in range(60):
        own = {t for t in range(len(index.terms)) if n in index.parts[t]}
        terms = own | set(draw.integers(0, len(index.terms), 30).tolist())
        scores = Counter()
        for t in terms:
            for part, gain in zip(index.parts[t], index.gains[t], strict=True):
                scores[part] += gain
        assert index.retrieve(sorted(terms)) == pytest.approx({p: s for p, s in scores.items() if s >= 0.7})


def test_blocks_travel_along_redirects(spark):
    rules = [Rule("allow", "com"), Rule("block", "bad.com", "/x/"), Rule("block", "net", "/es/")]
    pages = spark.createDataFrame([
        (1, "http://A.bad.COM/x/1?q#f", "r"), (2, "https://bad.com/y", "r"), (3, "http://one.org/a", "r"),
        (4, "http://two.org/b", "r"), (5, "http://three.org", "r"), (6, None, "r"), (7, "no address", "r"),
        (7, "no address", "r"), (8, "http://notbad.com", "r"), (9, "http://mixed.org/", "r")],
        "page_id long, url string, rule string").withColumn("blocked_url", F.lit("r"))
    links = spark.createDataFrame([
        ("http://one.org/a", "http://mid.org/"), ("http://mid.org/", "http://x.net/es/9"), (None, "http://two.org/b"),
        ("http://mixed.org/", "http://x.net/es/1"), ("http://mixed.org/", "http://good.com/")], "src string, dst string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, links, rules).collect()}
    assert found == {
        1: ("a.bad.com", "/x/1", "bad.com/x/", "block"), 2: ("bad.com", "/y", "com/", "allow"),
        3: ("one.org", "/a", None, "block"), 4: ("two.org", "/b", None, "allow"), 5: ("three.org", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("notbad.com", "", None, "allow"),
        9: ("mixed.org", "/", None, "allow")}


def test_canonical_links_and_redirects_are_read(spark):
    html = ("<link href='https://a.org/1' rel=canonical><meta http-equiv=\"refresh\" content=\"0; url=https://b.org/2\">"
            "<link rel=\"canonical\" href=\"/relative\">")
    pages = spark.createDataFrame([("u", html), ("v", None), (None, "")], "url string, html string")
    assert sorted(r.dst for r in declared_links(pages).collect()) == ["https://a.org/1", "https://b.org/2"]


def test_archive_records_name_all_that_the_format_requires(spark):
    rows = spark.createDataFrame([("http://a.example/", "é", "6ba7b810-9dad-11d1-80b4-00c04fd430c8"), (None, None, None)], "url string, html string, id string")
    first, second = (row[0].decode() for row in rows.select(warc_record(
        "url", "html", "id", F.when(F.col("id").isNotNull(), F.lit("2024-05-01 10:20:30").cast("timestamp_ntz")))).collect())
    assert first == ("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:6ba7b810-9dad-11d1-80b4-00c04fd430c8>\r\n"
                     "WARC-Date: 2024-05-01T10:20:30Z\r\nWARC-Target-URI: http://a.example/\r\nContent-Type: text/html\r\n"
                     "Content-Length: 2\r\n\r\né\r\n\r\n")
    assert "Content-Length: 0\r\n\r\n\r\n\r\n" in second


def test_damage_is_found_where_it_is(spark):
    kept = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.lit("big")).when(F.col("id") > 9, F.lit("small")).alias("archive"),
        (F.col("id") * 70_000).alias("offset"), F.encode(F.concat(F.lit("record "), "id"), "UTF-8").alias("record"))
    row = F.col("offset") / 70_000
    copy = kept.where(row != 5).withColumn("record", F.when(row == 2999, F.encode(F.lit("?"), "UTF-8"))
                                           .when(row == 3, None).otherwise(F.col("record")))
    more = spark.createDataFrame([("new", 0, b"x"), ("new", None, b"y")], "archive string, offset long, record binary")
    found = {(r.archive, r.offset): r.fault for r in damaged_records(kept, copy.union(copy).union(more)).collect()}
    assert found == {("big", 350_000): "missing", ("big", 2999 * 70_000): "changed", (None, 210_000): "changed",
                     ("new", 0): "added", ("new", None): "added"}
    assert damaged_records(kept, kept).count() == 0
    assert damaged_records(more.limit(0), more.limit(0)).count() == 0
