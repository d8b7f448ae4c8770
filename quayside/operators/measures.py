"""Dashboard measures: revenue totals, health index, month-over-month and rolling windows.

Time measures aggregate to days or months first, so every window runs over a
calendar-sized table (thousands of rows per group), never over sale lines.
Month and day spines are generated from their bounds with
``sequence``/``range``, so a month without data still gets its row.

Revenue measures take ``by``: grouping columns already on the fact rows,
typically attached by :func:`quayside.operators.slicing.slice_star`, which
also applies dimension filters. With no ``by`` a measure is one series.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.arith import safe_divide
from quayside.functions.dates import (
    DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_from_key, day_span, month_span,
)
from quayside.operators.reports import month_of_key, year_of_key


def total_revenue(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue per calendar year plus a total row whose year is NULL (per ``by`` group).

    Without ``by`` the total row is there even when there are no facts.
    """
    by = list(by)
    years = fact.select(*by, year_of_key().alias("calendar_year"), "revenue")
    total = F.sum("revenue").cast("decimal(28,2)").alias("total_revenue")
    if not by:
        per_year = years.groupBy("calendar_year").agg(total)
        overall = per_year.agg(F.sum("total_revenue").cast("decimal(28,2)").alias("total_revenue"))
        return per_year.unionByName(overall, allowMissingColumns=True)
    return years.groupingSets([[*by, "calendar_year"], by], *by, "calendar_year").agg(total)


def health_index(facts: Column, violations: Column) -> Column:
    """facts / (facts + violations) as a double; 0 when both are 0."""
    return safe_divide(facts, facts + violations, 0.0)


def data_health_index(fact: DataFrame, issues: DataFrame) -> DataFrame:
    """Sale lines against violations of every table and run (the units mix on purpose)."""
    tagged = (fact.select(F.lit(1).alias("f"), F.lit(0).alias("v"))
              .unionByName(issues.select(F.lit(0).alias("f"), F.lit(1).alias("v"))))
    counts = tagged.agg(F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("fact_rows"),
                        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("violations"))
    return counts.select("fact_rows", "violations",
                         health_index(F.col("fact_rows"), F.col("violations")).alias("health_index"))


def _spine_join(spine: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Spine left-joined to a small per-period aggregate (both bounded by the calendar)."""
    return spine.join(counts, key, "left")


def data_health_index_by_month(fact: DataFrame, issues: DataFrame,
                               start: dt.date = DEFAULT_CALENDAR_START,
                               end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    tagged = (fact.select(month_of_key().alias("month_start"), F.lit(1).alias("f"), F.lit(0).alias("v"))
              .unionByName(issues.select(F.trunc("detected_date", "month").alias("month_start"),
                                         F.lit(0).alias("f"), F.lit(1).alias("v"))))
    counts = tagged.groupBy("month_start").agg(F.sum("f").alias("fact_rows"),
                                               F.sum("v").alias("violations"))
    joined = _spine_join(month_span(fact.sparkSession, start, end), counts, "month_start")
    f = F.coalesce("fact_rows", F.lit(0)).cast("long")
    v = F.coalesce("violations", F.lit(0)).cast("long")
    return joined.select("month_start", f.alias("fact_rows"), v.alias("violations"),
                         health_index(f, v).alias("health_index"))


def month_over_month(monthly: DataFrame, value: str, group: list[str],
                     start: dt.date, end: dt.date, zero: Column) -> DataFrame:
    """Value per month on a gap-free spine, the previous month's value, and the ratio.

    ``monthly`` holds ``group`` columns, ``month_start`` and ``value`` for
    months with data (any range). Each group present gets every month from
    ``start``'s month to ``end``'s month; a month without data counts as
    ``zero``. The previous month reads the data even before ``start``. The
    ratio is (value − previous) / previous, 0 when previous is 0.
    """
    first = dt.date(start.year, start.month, 1)
    before = (dt.date(first.year - 1, 12, 1) if first.month == 1
              else dt.date(first.year, first.month - 1, 1))
    last = dt.date(end.year, end.month, 1)
    months = F.explode(F.sequence(F.lit(before), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    if group:
        spine = monthly.select(*group).distinct().select(*group, months.alias("month_start"))
    else:
        spine = monthly.sparkSession.range(1).select(months.alias("month_start"))
    keys = [*group, "month_start"]
    data = monthly.select(*[F.col(k).alias(f"_d_{k}") for k in keys], F.col(value).alias("_d_value"))
    filled = (spine.join(data, [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in keys], "left")
              .select(*keys, F.coalesce(F.col("_d_value"), zero).alias(value)))
    w = Window.partitionBy(*group).orderBy("month_start") if group else Window.orderBy("month_start")
    prev = f"prev_{value}"
    out = filled.withColumn(prev, F.lag(value).over(w))
    # The month before ``before`` is never needed: ``before`` only feeds ``prev`` of ``first``.
    out = out.where(F.col("month_start") >= F.lit(first))
    ratio = safe_divide(F.col(value) - F.col(prev), F.col(prev), 0.0)
    return out.select(*group, "month_start", value, prev, ratio.alias("mom_variance"))


def issue_mom_variance(issues: DataFrame, start: dt.date = DEFAULT_CALENDAR_START,
                       end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    monthly = issues.groupBy(F.trunc("detected_date", "month").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("issues"))
    return month_over_month(monthly, "issues", [], start, end, F.lit(0).cast("long"))


def issue_mom_variance_by_rule(issues: DataFrame, start: dt.date = DEFAULT_CALENDAR_START,
                               end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    monthly = issues.groupBy("table_name", "rule_violated",
                             F.trunc("detected_date", "month").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("issues"))
    return month_over_month(monthly, "issues", ["table_name", "rule_violated"], start, end,
                            F.lit(0).cast("long"))


def monthly_revenue_mom(fact: DataFrame, start: dt.date = DEFAULT_CALENDAR_START,
                        end: dt.date = DEFAULT_CALENDAR_END, by: Sequence[str] = ()) -> DataFrame:
    monthly = fact.groupBy(*by, month_of_key().alias("month_start")) \
        .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    return month_over_month(monthly, "revenue", list(by), start, end,
                            F.lit(0).cast("decimal(28,2)"))


def rolling_revenue(fact: DataFrame, days: int = 30, start: dt.date = DEFAULT_CALENDAR_START,
                    end: dt.date = DEFAULT_CALENDAR_END, by: Sequence[str] = ()) -> DataFrame:
    """Revenue of the ``days`` days ending on each calendar day; NULL when none.

    Facts whose date key is not a real date are ignored; facts before the
    calendar count in windows that reach them. With ``by``, every group
    present in the fact gets every calendar day (a NULL group is a group).
    """
    by = list(by)
    daily = (fact.select(*by, date_from_key("date_key").alias("full_date"), "revenue")
             .where(F.col("full_date").isNotNull())
             .groupBy(*by, "full_date").agg(F.sum("revenue").alias("revenue")))
    calendar = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date") \
        if start <= end else None
    if calendar is None:
        spine = daily.limit(0).select(*by, "full_date")
    elif by:
        spine = daily.select(*by).distinct().select(*by, calendar)
    else:
        spine = day_span(fact.sparkSession, start, end)
    # Days with sales and calendar days merge by grouping, not by a join.
    days_all = (daily.unionByName(spine.select(*by, "full_date", F.lit(None).cast(daily.schema["revenue"].dataType)
                                               .alias("revenue")))
                .groupBy(*by, "full_date").agg(F.sum("revenue").alias("revenue")))
    w = (Window.partitionBy(*by) if by else Window).orderBy(F.unix_date("full_date")) \
        .rangeBetween(1 - days, 0)
    rolled = days_all.withColumn("rolling_revenue", F.sum("revenue").over(w).cast("decimal(28,2)"))
    return (rolled.where(F.col("full_date").between(F.lit(start), F.lit(end)))
            .select(*by, "full_date", "rolling_revenue"))


def cohort_ltv(fact: DataFrame, lines: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Revenue per first-purchase month cohort and activity month, with its running total.

    ``lines`` is a slice of ``fact`` whose revenue counts, with the attributes ``by`` attached.
    A customer's cohort comes from all of ``fact``, so slicing never moves anyone. Facts
    without a real date are ignored.
    """
    dated = date_from_key("date_key").isNotNull()
    fact, lines = fact.where(dated), None if lines is None else lines.where(dated)
    monthly = (fact if lines is None else lines).groupBy(*by, "customer_key", month_of_key().alias("activity_month")) \
        .agg(F.sum("revenue").alias("revenue"))
    if lines is None:
        first = Window.partitionBy("customer_key")
        with_cohort = monthly.withColumn("cohort_month", F.min("activity_month").over(first))
    else:
        firsts = fact.groupBy("customer_key").agg(F.min(month_of_key()).alias("cohort_month"))
        with_cohort = monthly.join(firsts, "customer_key")
    cells = with_cohort.groupBy(*by, "cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    running = Window.partitionBy(*by, "cohort_month").orderBy("activity_month") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return cells.withColumn("cumulative_revenue",
                            F.sum("revenue").over(running).cast("decimal(28,2)"))


def customer_base_by_month(fact: DataFrame, start: dt.date = DEFAULT_CALENDAR_START,
                           end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """Customers whose first purchase is on or before each month end, and the month's newcomers."""
    firsts = fact.groupBy("customer_key").agg(F.min("date_key").alias("first_key"))
    per_month = firsts.groupBy(month_of_key("first_key").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("new_customers"))
    spine = month_span(fact.sparkSession, start, end)
    allm = spine.join(per_month, "month_start", "full_outer")
    w = Window.orderBy(F.col("month_start").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    cum = allm.withColumn("customers", F.sum(F.coalesce("new_customers", F.lit(0))).over(w))
    return (cum.where(F.col("month_start").between(F.lit(start), F.lit(end)))
            .select(F.last_day("month_start").alias("month_end"),
                    F.col("customers").cast("long").alias("customers"),
                    F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers")))
