"""Dashboard totals that each load brings up to date from its new rows alone.

Totals are kept per month. Distinct customers are kept as sketches, which can be merged: a quarter's
sketch is the union of its months', so a customer who buys in several of them counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import date_from_key, month_from_key

# 2^14 registers: a standard error below 1 %.
SKETCH_BITS = 14


def _sketch(customer: Column) -> Column:
    return F.hll_sketch_agg(customer, F.lit(SKETCH_BITS)).alias("customers")


def monthly_totals(facts: DataFrame, issues: DataFrame) -> DataFrame:
    """One row per month with facts or issues, NULL for facts without a real date, and the last keys counted."""
    month = F.when(date_from_key("date_key").isNotNull(), month_from_key("date_key"))
    nobody = F.lit(None).cast("bigint")
    sold = facts.groupBy(month.alias("month")).agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), _sketch(F.col("customer_key")),
        F.max("sales_key").alias("last_sales_key"))
    found = issues.groupBy(F.trunc("detected_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("issues"), _sketch(nobody), F.max("issue_id").alias("last_issue_id"))
    return merged_totals(sold.unionByName(found, allowMissingColumns=True))


def merged_totals(months: DataFrame, by: str = "month") -> DataFrame:
    """Rows of the same ``by`` added up."""
    return months.groupBy(by).agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("issues").alias("issues"),
        F.hll_union_agg("customers").alias("customers"), F.max("last_sales_key").alias("last_sales_key"),
        F.max("last_issue_id").alias("last_issue_id"))


def dashboard_totals(months: DataFrame) -> DataFrame:
    """Revenue, issues and customers per month, quarter, year and over all time."""
    periods = [F.struct(F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start")) for grain in ("month", "quarter", "year")]
    periods.append(F.struct(F.lit("all").alias("grain"), F.lit(None).cast("date").alias("period_start")))
    # The added row keeps 'all' there even before the first load.
    nothing = months.sparkSession.range(0).agg(_sketch(F.col("id")), F.max(F.lit(None).cast("date")).alias("month"))
    months = months.unionByName(nothing, allowMissingColumns=True)
    rows = months.select("*", F.explode(F.array(*periods)).alias("period")).where("month is not null or period.grain = 'all'")
    return merged_totals(rows, "period").select(
        "period.*", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        F.coalesce("issues", F.lit(0)).alias("total_issues"),
        F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("approx_customers"))
