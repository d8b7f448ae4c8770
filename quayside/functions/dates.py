"""Calendar expressions: yyyymmdd keys, months and the calendar spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import col_of

DEFAULT_CALENDAR_START = dt.date(2020, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2030, 12, 31)


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def _key_parts(k: Column) -> tuple[Column, Column, Column]:
    return (F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"),
            (k % 100).cast("int"))


def month_from_key(k: Column | str) -> Column:
    """First day of the month named by a yyyymmdd integer, NULL for an impossible month."""
    y, m, _ = _key_parts(col_of(k))
    ok = y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def date_from_key(k: Column | str) -> Column:
    """The date named by a yyyymmdd integer, NULL when it is not a real date.

    Parts are validated before ``make_date`` runs, so no invalid key reaches it.
    """
    k = col_of(k)
    y, m, d = _key_parts(k)
    first = month_from_key(k)
    ok = first.isNotNull() & (k >= 0) & d.between(1, 31)
    return F.when(ok & (d <= F.dayofmonth(F.last_day(first))), F.make_date(y, m, d))


def month_start(d: Column | str) -> Column:
    return F.trunc(col_of(d), "month")


def month_name(d: Column | str) -> Column:
    """The full English month name, e.g. 'March'."""
    return F.date_format(col_of(d), "MMMM")


def to_day(ts: Column | str) -> Column:
    return F.to_date(col_of(ts))


def day_span(spark: SparkSession, start: dt.date, end: dt.date, name: str = "full_date") -> DataFrame:
    """One row per day from start to end, both included; empty when start > end."""
    days = max((end - start).days + 1, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def month_span(spark: SparkSession, start: dt.date, end: dt.date, name: str = "month_start") -> DataFrame:
    """One row per calendar month touching [start, end], dated to its first day."""
    months = max((end.year - start.year) * 12 + end.month - start.month + 1, 0)
    first = dt.date(start.year, start.month, 1)
    return spark.range(months).select(
        F.add_months(F.lit(first), F.col("id").cast("int")).alias(name))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole-second boundaries crossed from start to end."""
    return (F.unix_seconds(col_of(end).cast("timestamp"))
            - F.unix_seconds(col_of(start).cast("timestamp")))
