"""The calendar dimension, generated from its bounds in one set-based plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import (
    DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_key, day_span, month_name,
)


def build_calendar(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR_START,
                   end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive (none when start > end)."""
    d = F.col("full_date")
    return day_span(spark, start, end).select(
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.year(d).alias("calendar_year"), F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("month_number_of_year"), month_name(d).alias("month_name"))
