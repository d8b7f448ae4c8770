"""Who is still buying: active customers per day and the lifetime curve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_from_key, day_span

NO_LONGER_BUYING_DAYS = 180


def active_customers(fact: DataFrame, days: int = 30, start: dt.date = DEFAULT_CALENDAR_START,
                     end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """Exact number of distinct customers who bought in the ``days`` days ending on each calendar day.

    A purchase keeps its customer active until the window has passed or the next purchase takes over.
    Each such interval counts one up where it starts and one down where it ends, so no row is copied
    for every day it covers. Facts without a real date are ignored.
    """
    bought = fact.select("customer_key", date_from_key("date_key").alias("day")).where("day is not null").distinct()
    following = F.lead("day").over(Window.partitionBy("customer_key").orderBy("day"))
    until = F.least(F.date_add("day", days), F.coalesce(following, F.date_add("day", days)))
    steps = F.inline(F.array(F.struct(F.col("day").alias("full_date"), F.lit(1).alias("step")),
                             F.struct(F.col("until").alias("full_date"), F.lit(-1).alias("step"))))
    calendar = day_span(fact.sparkSession, start, end).withColumn("step", F.lit(0))
    # One row per day is left, few enough to be summed up in one task.
    changes = bought.withColumn("until", until).select(steps).unionByName(calendar).groupBy("full_date").agg(F.sum("step").alias("step"))
    active = F.sum("step").over(Window.orderBy("full_date")).alias("active_customers")
    return changes.select("full_date", active).where(F.col("full_date").between(F.lit(start), F.lit(end)))


def lifetime_curve(fact: DataFrame, as_of: dt.date, quiet_days: int = NO_LONGER_BUYING_DAYS) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers still buying after each number of days.

    A customer has stopped if nothing was bought in the last ``quiet_days`` before ``as_of``; the lifetime then
    runs from first to last purchase. The others are only known to have been active until those days
    began. Customers won later and facts without a real date or after ``as_of`` are ignored.
    """
    observed = F.lit(as_of - dt.timedelta(days=quiet_days))
    day = date_from_key("date_key")
    spans = fact.where(day <= F.lit(as_of)).groupBy("customer_key").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    spans = spans.where(F.col("first") <= observed).select(
        F.datediff(F.least("last", observed), "first").alias("duration_days"), (F.col("last") <= observed).alias("has_stopped"))
    # One row per duration is left.
    by_duration = spans.groupBy("duration_days").agg(F.count(F.lit(1)).alias("customers"), F.count_if("has_stopped").alias("stopped"))
    longer = Window.orderBy(F.desc("duration_days"))
    shorter = Window.orderBy("duration_days").rowsBetween(Window.unboundedPreceding, 0)
    return (by_duration.withColumn("at_risk", F.sum("customers").over(longer)).where("stopped > 0")
            .select("duration_days", "at_risk", "stopped",
                    F.product(1 - F.col("stopped") / F.col("at_risk")).over(shorter).alias("survival")))
