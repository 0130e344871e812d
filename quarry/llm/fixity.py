"""Fixity audit of web archives: which records differ between two replicas.

The records of an archive file are hashed, and the hashes of ordered offset ranges
are hashed again, range over range, up to one root per file. Replicas that agree
are settled by their roots; where roots differ, only the differing branches are
followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: Bytes of an archive file under one lowest range, and ranges under one range of the next level, as powers of two.
RANGE_BITS = 20
FAN_BITS = 4


def warc_record(url: str | Column, body: str | Column, record_id: str | Column, captured: str | Column) -> Column:
    """A WARC/1.1 resource record, headers and body, as bytes.

    ``record_id`` is a UUID and ``captured`` a ``timestamp_ntz`` in UTC. Nulls are written as empty values.
    """
    captured = F.coalesce(F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(""))
    record_id = F.coalesce(F.col(record_id) if isinstance(record_id, str) else record_id, F.lit(""))
    body = F.coalesce(F.col(body) if isinstance(body, str) else body, F.lit(""))
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), record_id,
                    F.lit(">\r\nWARC-Date: "), captured, F.lit("\r\nWARC-Target-URI: "), url,
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"))
    return F.encode(F.concat(head, body, F.lit("\r\n\r\n")), "UTF-8")


def record_hashes(records: DataFrame) -> DataFrame:
    """``records(archive, offset, record)`` as ``(archive, offset, bytes, digest)``; a repeated record counts once,
    and a null one is a record without bytes."""
    return records.select("archive", "offset", F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("bytes"),
                          F.coalesce(F.sha2("record", 256), F.lit("")).alias("digest")).distinct()


def range_hashes(hashes: DataFrame, height: int) -> list[DataFrame]:
    """The levels ``(archive, span, digest)`` of the hash trees, lowest first; the last has one root per archive.

    Each level is stored and made from the one below it, so records are hashed over once.
    """
    def digest(*parts: str) -> Column:
        return F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct(*parts)))), 256).alias("digest")

    levels = [hashes.groupBy("archive", F.shiftright("offset", RANGE_BITS).alias("span"))
              .agg(digest("offset", "bytes", "digest")).checkpoint()]
    for _ in range(height):
        levels.append(levels[-1].groupBy("archive", F.shiftright("span", FAN_BITS).alias("above"))
                      .agg(digest("span", "digest")).withColumnRenamed("above", "span").checkpoint())
    return levels


def _differing(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose digests are not the same on both sides, or on one side only."""
    sides = one.select(*keys, F.lit(1).alias("side"), "digest").union(other.select(*keys, F.lit(2), "digest"))
    found = [F.collect_set(F.when(F.col("side") == n, F.col("digest"))) for n in (1, 2)]
    return (sides.groupBy(*keys).agg(*[F.sort_array(f).alias(f"side{n}") for n, f in enumerate(found, 1)])
            .where("side1 <> side2"))


def _under(rows: DataFrame, span: Column, branches: DataFrame) -> DataFrame:
    """The rows whose span is one of the branches."""
    named = branches.select(F.col("archive").alias("in_archive"), F.col("span").alias("in_span"))
    return rows.join(named, F.col("archive").eqNullSafe(F.col("in_archive")) & span.eqNullSafe(F.col("in_span")),
                     "left_semi")


def damaged_records(kept: DataFrame, replica: DataFrame) -> DataFrame:
    """Where ``replica(archive, offset, record)`` differs from ``kept``: ``(archive, offset, bytes, fault)``.

    ``fault`` is ``changed``, ``missing`` (from the replica) or ``added``; ``bytes`` is the
    length of the kept record, or of the added one. Null archives and offsets are
    places like any other. Two empty tables agree.
    """
    checkpoint_root(kept.sparkSession)
    sides = [record_hashes(kept).checkpoint(), record_hashes(replica).checkpoint()]
    last = max(s.agg(F.max("offset")).first()[0] or 0 for s in sides) >> RANGE_BITS
    height = -(-last.bit_length() // FAN_BITS)
    trees = [range_hashes(s, height) for s in sides]
    branches = _differing(trees[0][-1], trees[1][-1], ["archive", "span"])
    for level in reversed(range(height)):
        above = F.shiftright("span", FAN_BITS)
        branches = _differing(*[_under(t[level], above, branches) for t in trees], ["archive", "span"]).checkpoint()
    lowest = F.shiftright("offset", RANGE_BITS)
    one, other = [_under(s, lowest, branches) for s in sides]
    tagged = one.withColumn("side", F.lit(1)).union(other.withColumn("side", F.lit(2)))
    found = tagged.groupBy("archive", "offset").agg(
        F.sort_array(F.collect_set(F.when(F.col("side") == 1, F.col("digest")))).alias("kept"),
        F.sort_array(F.collect_set(F.when(F.col("side") == 2, F.col("digest")))).alias("copy"),
        F.coalesce(F.max(F.when(F.col("side") == 1, F.col("bytes"))), F.max("bytes")).alias("bytes"))
    fault = (F.when(F.size("copy") == 0, "missing").when(F.size("kept") == 0, "added").otherwise("changed"))
    return found.where("kept <> copy").select("archive", "offset", "bytes", fault.alias("fault"))
