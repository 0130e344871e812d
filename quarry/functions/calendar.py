"""Calendar parts of timestamps as Column expressions (all JVM-side, codegen'd)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day by hour: morning 5-11, afternoon 12-16, evening 17-21, night 22-4.
DAYPARTS = (("morning", 5, 11), ("afternoon", 12, 16), ("evening", 17, 21))
NIGHT = "night"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week: 1 Monday ... 7 Sunday."""
    return (F.weekday(_c(ts)) + 1).cast("int")


def day_name(ts: Column | str) -> Column:
    """English weekday name, 'Monday' ... 'Sunday'."""
    return F.date_format(_c(ts), "EEEE")


def month_name(ts: Column | str) -> Column:
    """English month name, 'January' ... 'December'."""
    return F.date_format(_c(ts), "MMMM")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def daypart(ts: Column | str, parts=DAYPARTS, other: str = NIGHT) -> Column:
    """Part of the day of a timestamp, from an ordered ladder of hour ranges."""
    hour = F.hour(_c(ts))
    expr = None
    for name, lo, hi in parts:
        cond = (hour >= lo) & (hour <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.when(hour.isNotNull(), F.lit(other)) if expr is not None else F.when(hour.isNotNull(), F.lit(other))
    return expr


def _ntz_epoch() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def ntz_to_instant(ts: Column | str) -> Column:
    """A zone-less timestamp as the instant with the same wall clock in UTC (independent of the session zone).

    Streaming watermarks and windows need instants; this keeps the conversion
    exact across daylight-saving changes of the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _ntz_epoch(), _c(ts)))


def instant_to_ntz(ts: Column | str) -> Column:
    """The inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), _ntz_epoch())
