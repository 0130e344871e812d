"""Text normalisation and word splitting.

Spark SQL has no Unicode normalisation function, so NFC is a small vectorised
pandas UDF; everything else (lower-casing, word extraction, white-space removal)
stays in JVM expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word is a maximal run of Unicode letters; digits, apostrophes and marks split words.
WORD_PATTERN = r"\p{L}+"


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; NULL stays NULL."""
    return text.str.normalize("NFC")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalised(col: Column | str) -> Column:
    """NFC, then lower case: composed and decomposed accents and case compare equal."""
    return F.lower(nfc(_c(col)))


def words(col: Column | str) -> Column:
    """Array of the words of a text after NFC and lower-casing; empty for NULL."""
    return F.coalesce(F.regexp_extract_all(normalised(col), F.lit(WORD_PATTERN), 0),
                      F.array().cast("array<string>"))


def squeezed(col: Column | str) -> Column:
    """NFC, lower case, all white space removed: a loose key for typed names."""
    return F.regexp_replace(normalised(col), r"(?U)\s+", "")
