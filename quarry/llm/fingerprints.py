"""Consistent weighted sampling: signatures whose collision rate is the weighted overlap of two documents.

A document is a bag of words weighted by their counts. For sample ``k`` every word
has its own r, c ~ Gamma(2, 1) and b ~ U(0, 1), drawn from a hash of the word and ``k``.
With t = floor(ln(weight) / r + b), the word bids ln c - r (t - b + 1), and the lowest
bid is the sample. Two documents get the same sample with probability
sum(min(weights)) / sum(max(weights)), their generalised Jaccard similarity.

Everything is built-in column expressions: words are counted in their row, and the
lowest bids are plain minima that aggregate where the rows are. Logarithms are the
dearest part of a bid, so the gamma draws use closed forms: r is the cube of a
nearly normal number (Wilson-Hilferty), made from the number of set bits in a hash,
and ln c is half the logarithm of a uniform number plus a polynomial.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Samples in a signature; the likeness of two signatures has a standard error of at most 0.09.
SAMPLES = 32
SPACE = r"[\x20\x09-\x0D]+"


def log_gamma_terms(degree: int = 4) -> list[float]:
    """Coefficients, highest first, of ln c - ln(u) / 2 as a polynomial in u, where c is the u-quantile of Gamma(2, 1)."""
    level = (np.arange(20_000) + 0.5) / 20_000
    low, high = np.zeros_like(level), np.full_like(level, 64.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < level
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return np.polyfit(level, np.log(low) - np.log(level) / 2, degree, w=np.sqrt(1 - level) + 0.02).tolist()


def word_hashes(text: str | Column) -> Column:
    """The sorted hashes of a text's words, repeats included.

    A null text or one without words has the empty word, so that such texts are alike.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    trimmed = F.regexp_replace(text, f"^{SPACE}|{SPACE}$", "")
    return F.sort_array(F.transform(F.split(trimmed, SPACE), lambda word: F.xxhash64(word)))


def _bid(sample: int, terms: list[float]) -> Column:
    """The bid of ``word`` with the logarithm ``weight``; 31, 17 and 16 bits of one hash give r, c and b."""
    mark = f"xxhash64(word, {sample})"
    high = f"shiftrightunsigned({mark}, 48)"
    b = f"(({high} + 0.5D) * {2.0 ** -16!r}D)"
    normal = f"((bit_count({mark} & 2147483647) + ({high} & 255) * {2.0 ** -8!r}D - 16) / 2.8D)"
    root = f"(0.9444444D + 0.2357023D * {normal})"
    r = f"greatest(0.02D, 2 * {root} * {root} * {root})"
    u = f"(((shiftrightunsigned({mark}, 31) & 131071) + 0.5D) * {2.0 ** -17!r}D)"
    curve = f"{terms[0]!r}D"
    for term in terms[1:]:
        curve = f"({curve} * {u} + {term!r}D)"
    return F.expr(f"0.5D * ln({u}) + {curve} - {r} * (floor(weight / {r} + {b}) - {b} + 1)")


def signatures(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """The signature of each row of ``texts(*keys, text)``: ``(*keys, signature array<double>)``.

    Rows with the same keys must have the same text. ``texts`` partitioned by one of
    the keys is not shuffled again.
    """
    starts = (texts.select(*keys, word_hashes("text").alias("words"))
              .select(*keys, "words", F.expr("filter(sequence(0, size(words) - 1), "
                                             "i -> i = 0 or words[i] <> words[i - 1])").alias("starts")))
    counted = starts.select(*keys, F.expr(
        "inline(transform(starts, (s, j) -> struct(words[s] as word, "
        "ln(cast(coalesce(get(starts, j + 1), size(words)) - s as double)) as weight)))"))
    terms = log_gamma_terms()
    lowest = counted.groupBy(*keys).agg(*[F.min(_bid(k, terms)).alias(f"sample{k}") for k in range(samples)])
    return lowest.select(*keys, F.array(*[f"sample{k}" for k in range(samples)]).alias("signature"))


def likeness(one: str | Column, other: str | Column) -> Column:
    """Share of equal samples of two signatures, from 0 to 1."""
    equal = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)
    return F.size(equal) / F.size(one)


def signature_text(signature: str | Column) -> Column:
    """A signature as text: four hexadecimal digits for each sample."""
    return F.array_join(F.transform(signature, lambda s: F.right(F.lpad(F.hex(F.xxhash64(s)), 16, "0"), F.lit(4))), "")
