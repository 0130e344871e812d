"""Phrases whose words occur together far more often than apart, per language.

The corpus is cut into shards, and each becomes an FM-index over word numbers: the
Burrows-Wheeler transform of its word sequence, with breaks between the pieces that
phrases may not cross. Every phrase is an interval of index rows. Putting all preceding
words in front of all intervals at once gives the next longer phrases with their
counts; the rows of such an interval also lie in the interval of the phrase without its
last word, so each phrase is known by its extensions to either side. Counts are summed
over the shards.

A phrase can only be frequent if its parts are. Two-word phrases are therefore counted
by a hash first, and what is certainly rare is left out before texts are exchanged. The
filter has a fixed size, whatever the corpus; it never drops a frequent phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vocabulary import byte_table, split_words
from quarry.session import ship_package, work_dir

#: Bytes of text in a shard.
SHARD = 1 << 21
#: Bits of the filter for frequent two-word phrases.
FILTER = 1 << 27
#: Phrases that a task hands over at once.
TOGETHER = 1 << 17
#: Phrases end at these characters.
PIECES = byte_table(breaks=b".,;:!?\n\x0b\x0c\r")
INDEX = "lang string, words binary, preceding binary"


def shards(data: bytes) -> Iterator[bytes]:
    """The data in slices of about ``SHARD`` bytes that end at a break; a longer piece stays whole."""
    at = 0
    while at < len(data):
        end = data.rfind(b"\n", at, at + SHARD) + 1 or data.find(b"\n", at + SHARD) + 1 or len(data)
        yield data[at:end]
        at = end


def index_texts(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """One row for each shard: its words, and the number of the word before every suffix, in the suffixes' order.

    Suffixes are ordered by their first two words, which is all that phrases of three words
    need. Number 0 is a break; words count from 1. ``texts`` is emptied.
    """
    joined = b"\n".join([*texts, b""])
    texts.clear()
    for data in shards(joined.translate(PIECES)):
        words = split_words(data)
        if not len(words.ids):
            continue
        breaks = np.cumsum(np.diff(words.pieces, prepend=words.pieces[0]) > 0)
        sequence = np.zeros(len(words.ids) + breaks[-1] + 1, np.int64)
        sequence[np.arange(len(words.ids)) + breaks] = words.ids + 1
        order = np.argsort(sequence << 32 | np.roll(sequence, -1))
        yield pa.record_batch({"lang": [lang], "words": [b"\n".join(words.vocabulary.to_pylist())],
                               "preceding": [sequence[order - 1].astype(np.int32).tobytes()]})


def build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The indexes of one task's texts ``(lang, text)``, as UTF-8. About one shard of text waits in memory at a time."""
    waiting, sizes = defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            lang, text = lang.as_py(), text.as_py()
            waiting[lang].append(text)
            sizes[lang] += len(text)
            if sum(sizes.values()) >= SHARD:
                largest = max(sizes, key=sizes.get)
                sizes.pop(largest)
                yield from index_texts(largest, waiting.pop(largest))
    for lang, texts in waiting.items():
        yield from index_texts(lang, texts)


class PhraseIndex:
    """The intervals of all phrases of up to three words in one shard."""

    def __init__(self, lang: str, words: bytes, preceding: bytes):
        self.words = pa.array(words.split(b"\n"), pa.binary()).cast(pa.string())
        before = np.frombuffer(preceding, np.int32).astype(np.int64)
        # Row p is the suffix that puts one more word in front of the suffix in row ``after[p]``.
        self.after = np.sort(before << 32 | np.arange(len(before))) & 0xFFFFFFFF
        self.first = before[self.after]
        seed = xxhash.xxh64_intdigest(lang)
        self.hashes = np.array([0, *(xxhash.xxh64_intdigest(word, seed) for word in words.split(b"\n"))], np.uint64)

    def single(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self._intervals(self.first, np.zeros(0, np.int64))

    def extend(self, inside: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Put every preceding word in front of all phrases.

        Takes and gives the interval of each row and the phrases' word numbers; last come
        the numbers of rows. A phrase with a break in it has a 0 among its words.
        """
        return self._intervals(self.first << 32 | inside[self.after], phrases)

    def _intervals(self, keys: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.diff(np.append(starts, len(keys)))
        phrases = self.first[starts].astype(np.int32)[:, None]
        if len(shorter):
            phrases = np.column_stack([phrases, shorter[keys[starts] & 0xFFFFFFFF]])
        return np.repeat(np.arange(len(starts), dtype=np.int32), counts), phrases, counts

    def marks(self, phrases: np.ndarray) -> np.ndarray:
        """A hash of two-word phrases that is the same in every shard."""
        mixed = self.hashes[phrases[:, 0]] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[phrases[:, 1]]
        return (mixed ^ mixed >> np.uint64(31)).view(np.int64)

    def texts(self, phrases: np.ndarray) -> pa.Array:
        return pc.binary_join_element_wise(*(self.words.take(pa.array(column - 1)) for column in phrases.T), " ")


def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, PhraseIndex]]:
    for batch in batches:
        for columns in zip(*batch.select(["lang", "words", "preceding"]).columns):
            lang, words, preceding = (value.as_py() for value in columns)
            yield lang, PhraseIndex(lang, words, preceding)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and count of every two-word phrase of a shard."""
    for _, index in read_indexes(batches):
        inside, words, _ = index.single()
        _, pairs, counts = index.extend(inside, words)
        real = (pairs > 0).all(axis=1)
        marks, counts = index.marks(pairs[real]), counts[real]
        del index, inside, words, pairs, real
        for at in range(0, len(marks), TOGETHER):
            yield pa.record_batch({"mark": marks[at:at + TOGETHER], "n": counts[at:at + TOGETHER]})


def frequent_pairs(indexes: DataFrame, least: int) -> np.ndarray:
    """A filter of ``FILTER`` bits, set for every two-word phrase that occurs ``least`` times or more."""
    # Every shard has counted its own phrases, so adding them up once more before the exchange would only take memory.
    counted = indexes.mapInArrow(count_pairs, "mark long, n long").repartition("mark")
    frequent = counted.groupBy("mark").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.pmod("mark", F.lit(FILTER)) + 1
    blocks = frequent.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((FILTER // 32768, 4096), np.uint8)
    for row in blocks:
        bits[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """How often phrases of one to three words occur: ``(lang, phrase, size, n)``.

    Every word is there, and every longer phrase that occurs ``least`` times or more.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "phrase-indexes")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts.mapInArrow(build_indexes, INDEX).write.parquet(folder)
    indexes = spark.read.schema(INDEX).parquet(folder)
    bits = spark.sparkContext.broadcast(frequent_pairs(indexes, least))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, index in read_indexes(batches):
            inside, words, counts = index.single()
            found = [(words[1:], counts[1:])]  # the first interval holds the breaks
            inside, pairs, counts = index.extend(inside, words)
            place = index.marks(pairs) % FILTER
            kept = (pairs > 0).all(axis=1) & (bits.value[place >> 3] >> (place & 7) & 1 > 0)
            found.append((pairs[kept], counts[kept]))
            longer, triples, counts = index.extend(inside, pairs)
            starts = np.flatnonzero(np.diff(longer, prepend=-1))
            # Without its last word a phrase lies around the same rows; without its first, around the rows after them.
            both = kept[inside[starts]] & kept[inside[index.after[starts]]]
            found.append((triples[both], counts[both]))
            for some, n in found:
                for at in range(0, len(n), TOGETHER):
                    texts = index.texts(some[at:at + TOGETHER])
                    yield pa.record_batch({"lang": pa.repeat(lang, len(texts)), "phrase": texts, "size": pa.repeat(
                        pa.scalar(some.shape[1], pa.int32()), len(texts)), "n": n[at:at + TOGETHER]})

    counted = indexes.mapInArrow(phrases, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(
        (F.col("size") == 1) | (F.col("n") >= least))


def find_collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, most: int = 2_000) -> DataFrame:
    """The ``most`` phrases of two and three words of every language that belong together most.

    ``docs(lang, text)`` may have more columns. Texts are compared without regard to the
    case of A-Z; phrases end at punctuation and line breaks. A phrase that occurs ``a``
    times is cut where that makes it weakest: into parts that occur ``l`` and ``r`` times,
    with the least ``score``, a million times ``a * a / (l * r)`` without its fraction.
    Phrases inside a longer one that holds ``covered_percent`` of their occurrences are
    left out. Equal scores rank by ``a``, then by the phrase. A null language is ``und``, a
    null text is empty, and an empty table has no phrases.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "phrase-counts")
    count_phrases(docs, least).write.parquet(folder)
    counts = spark.read.schema("lang string, phrase string, size int, n long").parquet(folder)
    words = F.split("phrase", " ")
    candidates = counts.where((F.col("size") > 1) & (F.col("n") >= least)).select("lang", "phrase", "size", F.col("n").alias("a"))

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns(
        {"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        parts = counts.where(F.col("n") >= least).select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cuts = cuts.join(parts, ["lang", side])
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r")}
    scored = cuts.withColumns({f"exact_{name}": value for name, value in exact.items()}).withColumn(
        "score", F.expr("(exact_a * exact_a * 1000000) div (exact_l * exact_r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.where("size > 2").select(
        "lang", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda at: part(at, F.lit(2)))).alias("phrase"),
        F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    total = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                             F.col("total").alias("n"), "score")
