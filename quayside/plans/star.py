"""Star-schema reports and dashboard measures over the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import measures, reports, retention
from quayside.operators.mart import sales_mart
from quayside.operators.slicing import Dimension, slice_star
from quayside.operators.typos import customer_name_typos as name_typos
from quayside.plans.common import AS_OF, table, working_warehouse


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "fact_sales")


def customer_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lifetime value, profit and tier per customer with sales.

    Exposed as the view ``customer_performance``.
    """
    out = reports.customer_performance(_fact(spark, root), table(spark, root, "dim_customer"))
    out.createOrReplaceTempView("customer_performance")
    return out


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_performance(_fact(spark, root), table(spark, root, "dim_product"))


def health_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.health_counts(_fact(spark, root), table(spark, root, "dim_customer"),
                                 table(spark, root, "dim_product"),
                                 table(spark, root, "quality_issues"))


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_category_month(_fact(spark, root), table(spark, root, "dim_product"))


def revenue_by_country_quarter(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_country_quarter(_fact(spark, root), table(spark, root, "dim_customer"))


def customer_tier_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    perf = reports.customer_performance(_fact(spark, root), table(spark, root, "dim_customer"))
    return reports.customer_tier_mix_by_country(perf)


def top_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    perf = reports.customer_performance(_fact(spark, root), table(spark, root, "dim_customer"))
    return reports.top_customers_by_country(perf)


def profit_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.profit_margin_by_category(_fact(spark, root), table(spark, root, "dim_product"))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_summary(_fact(spark, root))


def customer_purchase_span(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_purchase_span(_fact(spark, root))


def fact_foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.fact_foreign_key_check(_fact(spark, root), table(spark, root, "dim_customer"),
                                          table(spark, root, "dim_product"))


def repeated_source_ids(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeated_source_ids(table(spark, root, "dim_customer"),
                                       table(spark, root, "dim_product"))


def product_name_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_name_variant_groups(table(spark, root, "dim_product"))


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(_fact(spark, root))


def approx_revenue_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_revenue_quantiles_by_category(_fact(spark, root),
                                                        table(spark, root, "dim_product"))


def publish_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write the flat sales table for BI import, partitioned by month, and return it."""
    mart = sales_mart(_fact(spark, root), table(spark, root, "dim_customer"), table(spark, root, "dim_product"))
    by_month = mart.withColumn("sale_month", F.date_format("full_date", "yyyyMM"))
    wh = working_warehouse(spark, root)
    # Rebalancing gives each month few files and splits a month too large for one.
    wh.replace("sales_mart", by_month.hint("rebalance", "sale_month"), partition_by=("sale_month",))
    return wh.table("sales_mart").select(*mart.columns)


# ---- measures ----------------------------------------------------------

def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return measures.total_revenue(_fact(spark, root))


def data_health_index(spark: SparkSession, root: str) -> DataFrame:
    return measures.data_health_index(_fact(spark, root), table(spark, root, "quality_issues"))


def data_health_index_by_month(spark: SparkSession, root: str) -> DataFrame:
    return measures.data_health_index_by_month(_fact(spark, root),
                                               table(spark, root, "quality_issues"))


def issue_mom_variance(spark: SparkSession, root: str) -> DataFrame:
    return measures.issue_mom_variance(table(spark, root, "quality_issues"))


def issue_mom_variance_by_rule(spark: SparkSession, root: str) -> DataFrame:
    return measures.issue_mom_variance_by_rule(table(spark, root, "quality_issues"))


def monthly_revenue_mom(spark: SparkSession, root: str) -> DataFrame:
    return measures.monthly_revenue_mom(_fact(spark, root))


def rolling_revenue_30d(spark: SparkSession, root: str) -> DataFrame:
    return measures.rolling_revenue(_fact(spark, root), days=30)


def rolling_revenue_30d_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The revenue tracker's 30-day trend line per product category.

    The fact is sliced by the product dimension (facts whose product has no
    dimension row drop out, as in every category report); each category
    with sales gets every calendar day.
    """
    dims = {"product": Dimension(table(spark, root, "dim_product"), "product_key")}
    lines = slice_star(_fact(spark, root), dims, by={"product": ["category"]})
    return measures.rolling_revenue(lines, days=30, by=["category"])


def cohort_ltv(spark: SparkSession, root: str) -> DataFrame:
    return measures.cohort_ltv(_fact(spark, root))


def cohort_ltv_by_country(spark: SparkSession, root: str) -> DataFrame:
    """What each month's new customers go on to spend, per customer country."""
    fact, dims = _fact(spark, root), {"customer": Dimension(table(spark, root, "dim_customer"), "customer_key")}
    return measures.cohort_ltv(fact, slice_star(fact, dims, by={"customer": ["country"]}), ["country"])


def cohort_ltv_by_category(spark: SparkSession, root: str) -> DataFrame:
    """What each month's new customers go on to spend, per product category."""
    fact, dims = _fact(spark, root), {"product": Dimension(table(spark, root, "dim_product"), "product_key")}
    return measures.cohort_ltv(fact, slice_star(fact, dims, by={"product": ["category"]}), ["category"])


def customer_base_by_month(spark: SparkSession, root: str) -> DataFrame:
    return measures.customer_base_by_month(_fact(spark, root))


def active_customers_30d(spark: SparkSession, root: str) -> DataFrame:
    """Customers who bought within the last 30 days, for each calendar day."""
    return retention.active_customers(_fact(spark, root), days=30)


def customer_lifetime_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers still buying after each number of days."""
    return retention.lifetime_curve(_fact(spark, root), AS_OF.date())


def customer_name_typos(spark: SparkSession, root: str) -> DataFrame:
    """Customer names that differ by a single typo, likely duplicates."""
    return name_typos(table(spark, root, "dim_customer"))
