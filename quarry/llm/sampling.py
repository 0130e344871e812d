"""Bounded samples for training models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_draw(seed: int = 0) -> Column:
    """A seeded hash of the column ``text``, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) * F.lit(2.0 ** -53)


def bounded_sample(rows: DataFrame, most: int, seed: int = 0, draw: str | None = None) -> DataFrame:
    """``most`` rows with different values of ``text``, or one of every text if there are fewer, in no order.

    A seeded hash of the text chooses them: those with the lowest. Only hashes are sorted,
    and only from the part of their range that should hold enough; where copies make these
    too few, more of the range is taken. The choice is a plain filter, so that a join in
    ``rows`` need not move the other texts. Of rows with the same text the least value of
    every other column is taken. ``draw`` names a column that holds ``text_draw`` already: if
    it was added before a join, texts need not move to be counted.
    """
    names = [c for c in rows.columns if c != draw]
    draw = F.col(draw) if draw else text_draw(seed)
    wanted = 1.2 * most + 100
    part = wanted / max(1, rows.count())
    while True:
        drawn = rows.where(draw <= part).select(draw.alias("draw")).distinct()
        found, last = drawn.orderBy("draw").limit(most).agg(F.count("draw"), F.max("draw")).first()
        if found >= most or part >= 1:
            break
        part *= wanted / max(1, found)
    others = [F.min(f"`{c}`").alias(c) for c in names if c != "text"]
    chosen = rows.where(draw <= F.lit(last).cast("double"))
    return chosen.groupBy("text").agg(*others).select(*[f"`{c}`" for c in names]) if others else chosen.select("text").distinct()


def sample_each(rows: DataFrame, group: str, most: int, seed: int = 0) -> DataFrame:
    """``most`` different texts of every value of the text column ``group``, or all of them if there are fewer.

    The result ``(group, text, mark)`` holds somewhat more; the lowest marks of a group are its sample.
    """
    mark = F.xxhash64(F.lit(seed), "text")
    draw = F.shiftrightunsigned(mark, 11) * F.lit(2.0 ** -53)
    wanted = 1.2 * most + 100
    parts = {name: wanted / count for name, count in rows.groupBy(group).count().collect()}
    while True:
        table = rows.sparkSession.createDataFrame(list(parts.items()), f"`{group}` string, part double")
        few = rows.join(F.broadcast(table), group).where(draw <= F.col("part")).select(group, "text", mark.alias("mark"))
        if all(part >= 1 for part in parts.values()):
            return few.distinct()
        found = dict(few.select(group, "mark").distinct().groupBy(group).count().collect())
        short = [name for name, part in parts.items() if part < 1 and found.get(name, 0) < most]
        if not short:
            return few.distinct()
        for name in short:
            parts[name] *= wanted / max(1, found.get(name, 0))
