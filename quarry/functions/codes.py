"""Code dictionaries of the bike readings and Column expressions that apply them.

Codes are matched by numeric value: the column is cast to double before the
lookup, so an integer 1 and a float 1.0 decode alike. A code that is not a key,
NaN or NULL decodes to NULL and the row is kept.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season codes of the hourly bike readings and their labels.
SEASONS = {0.0: "spring", 1.0: "summer", 2.0: "autumn", 3.0: "winter"}

# Weather codes of the hourly bike readings and their labels.
WEATHER = {
    1.0: "Clear",
    2.0: "Scattered clouds",
    3.0: "Broken clouds",
    4.0: "Cloudy",
    7.0: "Rain",
    10.0: "Rain with thunderstorm",
    26.0: "Snowfall",
}


def code_map(mapping: dict[float, str]) -> Column:
    """A literal ``map<double,string>``; constant folding turns it into one literal."""
    return F.create_map(*chain.from_iterable((F.lit(float(k)), F.lit(v)) for k, v in mapping.items()))


def decode_code(col: Column | str, mapping: dict[float, str]) -> Column:
    """The label of a numeric code, NULL for unknown codes, NaN and NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(code_map(mapping), c.cast("double"))


def is_known_code(col: Column | str, mapping: dict[float, str]) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double").isin([float(k) for k in mapping])


def is_missing(col: Column | str) -> Column:
    """NULL or NaN: the values a pandas-style profile treats as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)


def double_text(col: Column | str) -> Column:
    """Shortest decimal text of a double with at least one fraction digit and no exponent: 1.0 -> '1.0'.

    Very large and very small numbers, which Spark prints as ``1.2E7``, have their
    decimal point moved to its place.
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("double").cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*$|[-.]", ""), r"(?<=[0-9])0+$", "")
    place = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int") + 1  # digits before the point
    whole = F.when(place > 0, F.rpad(F.substr(digits, F.lit(1), place), place, F.lit("0"))).otherwise("0")
    part = F.when(place > 0, F.substr(digits, place + 1)).otherwise(F.concat(F.repeat(F.lit("0"), -place), digits))
    return (F.when(text.contains("E"), F.concat(sign, whole, F.lit("."), F.when(part == "", "0").otherwise(part)))
            .otherwise(text))
