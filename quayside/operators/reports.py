"""Star-schema reports: customer and product value, slices by dimension attributes.

Facts are aggregated to the dimension key before joining whenever the report
groups by that key (dimension keys are unique), so the join sees one row per
key instead of one per sale line. Dimension joins are plain equi-joins;
adaptive execution broadcasts a dimension only when its measured size is
under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.functions.dates import (
    DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_from_key, date_key, month_from_key,
)
from quayside.functions.arith import approx_distinct, ratio_or_null
from quayside.operators.topk import top_k_per_group

TIER_LOW = 2500
TIER_HIGH = 10000


def customer_tier(revenue: Column, low: int = TIER_LOW, high: int = TIER_HIGH) -> Column:
    """Above ``high``: Tier 1; ``low`` to ``high`` inclusive: Tier 2; else (NULL too) Tier 3."""
    return (F.when(revenue > high, F.lit(S.TIER_1))
            .when(revenue.between(low, high), F.lit(S.TIER_2))
            .otherwise(F.lit(S.TIER_3)))


def month_of_key(k: str = "date_key") -> Column:
    """First day of the month named by a yyyymmdd key."""
    return month_from_key(k)


def year_of_key(k: str = "date_key") -> Column:
    return F.floor(F.col(k) / 10000).cast("int")


def customer_performance(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_key = fact.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("revenue").alias("lifetime_value"),
        F.sum("profit").alias("total_profit"))
    customers = dim_customer.select("customer_key", "customer_name", "country")
    return per_key.join(customers, "customer_key", "inner").select(
        "customer_key", "customer_name", "country",
        F.col("total_orders").cast("long").alias("total_orders"),
        "lifetime_value", "total_profit",
        customer_tier(F.col("lifetime_value")).alias("customer_segment"))


def product_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    per_key = fact.groupBy("product_key").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.count_distinct("customer_key").cast("long").alias("customers"))
    products = dim_product.select("product_key", "product_name", "category")
    return per_key.join(products, "product_key", "inner").select(
        "product_key", "product_name", "category", "units", "revenue", "orders", "customers",
        ratio_or_null("revenue", "units").alias("avg_unit_revenue"))


def health_counts(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                  issues: DataFrame) -> DataFrame:
    """Four labelled row counts, computed as one union of tagged rows and one aggregate."""
    tagged = (fact.select(F.lit(S.HEALTH_FACTS).alias("metric"))
              .unionByName(dim_customer.select(F.lit(S.HEALTH_CUSTOMERS).alias("metric")))
              .unionByName(dim_product.select(F.lit(S.HEALTH_PRODUCTS).alias("metric")))
              .unionByName(issues.select(F.lit(S.HEALTH_ISSUES).alias("metric"))))
    labels = fact.sparkSession.createDataFrame(
        [(S.HEALTH_FACTS,), (S.HEALTH_CUSTOMERS,), (S.HEALTH_PRODUCTS,), (S.HEALTH_ISSUES,)],
        "metric string")
    counts = tagged.groupBy("metric").agg(F.count(F.lit(1)).alias("value"))
    return (labels.join(counts, "metric", "left")
            .select("metric", F.coalesce("value", F.lit(0)).cast("long").alias("value")))


def revenue_by_category_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    lines = fact.select("product_key", "order_id", "quantity", "revenue",
                        month_of_key().alias("month"))
    joined = lines.join(dim_product.select("product_key", "category"), "product_key", "inner")
    return joined.groupBy("category", "month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").cast("long").alias("orders"))


def revenue_by_country_quarter(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    month = ((F.col("date_key") / 100) % 100).cast("int")
    lines = fact.select("customer_key", "revenue", "profit",
                        year_of_key().alias("calendar_year"),
                        (F.floor((month - 1) / 3) + 1).cast("int").alias("calendar_quarter"))
    per_key = lines.groupBy("customer_key", "calendar_year", "calendar_quarter").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    joined = per_key.join(dim_customer.select("customer_key", "country"), "customer_key", "inner")
    return joined.groupBy("country", "calendar_year", "calendar_quarter").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("profit").cast("decimal(28,2)").alias("profit"),
        F.count(F.lit(1)).alias("customers"))


def customer_tier_mix_by_country(performance: DataFrame) -> DataFrame:
    mix = performance.groupBy("country", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_value").cast("decimal(28,2)").alias("revenue"))
    totals = mix.groupBy(F.col("country").alias("_country")).agg(F.sum("revenue").alias("_total"))
    return (mix.join(totals, F.col("country").eqNullSafe(F.col("_country")), "inner")
            .select("country", "customer_segment", "customers", "revenue",
                    ratio_or_null("revenue", "_total").alias("share_of_country_revenue")))


def top_customers_by_country(performance: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(
        performance, ["country"],
        [F.col("lifetime_value").desc_nulls_last(), F.col("customer_key").asc()], k,
        salt_cols=["customer_key"])
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "customer_key",
                         "customer_name", "lifetime_value", "total_orders", "customer_segment")


def profit_margin_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    costed = F.col("cost").isNotNull()
    per_key = fact.groupBy("product_key").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(costed, F.col("revenue"))).alias("costed_revenue"),
        F.sum(F.when(costed, F.col("profit"))).alias("profit"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(costed).alias("costed_lines"))
    joined = per_key.join(dim_product.select("product_key", "category"), "product_key", "inner")
    agg = joined.groupBy("category").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum("costed_revenue"), F.lit(0)).cast("decimal(28,2)").alias("costed_revenue"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(28,2)").alias("profit"),
        F.sum("lines").alias("lines"), F.sum("costed_lines").alias("costed_lines"))
    return agg.select("category", "revenue", "costed_revenue", "profit",
                      ratio_or_null("profit", "costed_revenue").alias("margin"),
                      ratio_or_null("costed_lines", "lines").alias("costed_share"))


def order_summary(fact: DataFrame, lines_per_task: int = 250_000) -> DataFrame:
    """Size, value, customers and dates of each order.

    Orders are dealt over as many tasks as the number of lines asks for. Distinct products
    and customers are counted as changes between sorted neighbours, which needs no table of
    all pairs in memory.
    """
    def is_new(column: str) -> Column:
        before = F.lag(column).over(Window.partitionBy("order_id").orderBy(column))
        return F.col(column).isNotNull() & ~F.col(column).eqNullSafe(before)

    lines = fact.select("order_id", "product_key", "customer_key", "quantity", "revenue", "date_key")
    dealt = lines.repartition(1 + fact.count() // lines_per_task, "order_id")
    marked = dealt.withColumn("new_product", is_new("product_key")).withColumn("new_customer", is_new("customer_key"))
    return marked.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("new_product").alias("products"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count_if("new_customer").alias("customer_keys"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"))


def customer_purchase_span(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_key").agg(
        date_from_key(F.min("date_key")).alias("first_purchase_date"),
        date_from_key(F.max("date_key")).alias("last_purchase_date"),
        F.count_distinct(month_of_key()).cast("long").alias("active_months"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.count(F.lit(1)).alias("lines"))


def fact_foreign_key_check(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                           calendar_start: dt.date = DEFAULT_CALENDAR_START,
                           calendar_end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """One row per fact and broken reference, from one pass over the facts."""
    customers = dim_customer.select("customer_key", F.lit(True).alias("_has_customer"))
    products = dim_product.select("product_key", F.lit(True).alias("_has_product"))
    d = date_from_key("date_key")
    in_calendar = d.isNotNull() & (date_key(d) == F.col("date_key")) & \
        d.between(F.lit(calendar_start), F.lit(calendar_end))
    checked = (fact.select("sales_key", "customer_key", "product_key", "date_key")
               .join(customers, "customer_key", "left")
               .join(products, "product_key", "left"))
    broken = F.array_compact(F.array(
        F.when(F.col("customer_key").isNotNull() & F.col("_has_customer").isNull(),
               F.struct(F.lit("customer_key").alias("key_name"),
                        F.col("customer_key").cast("long").alias("key_value"))),
        F.when(F.col("product_key").isNotNull() & F.col("_has_product").isNull(),
               F.struct(F.lit("product_key").alias("key_name"),
                        F.col("product_key").cast("long").alias("key_value"))),
        F.when(F.col("date_key").isNotNull() & ~in_calendar,
               F.struct(F.lit("date_key").alias("key_name"),
                        F.col("date_key").cast("long").alias("key_value")))))
    return checked.select("sales_key", F.inline(broken))


def repeated_source_ids(dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    def per(dim: DataFrame, table: str, src: str, key: str, name: str) -> DataFrame:
        g = dim.groupBy(F.col(src).alias("source_id")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_list(F.col(key).cast("long"))).alias("keys"),
            F.count_distinct(name).cast("long").alias("distinct_names"))
        return g.where((F.col("rows") >= 2) | F.col("source_id").isNull()).select(
            F.lit(table).alias("table_name"), F.col("source_id").cast("int").alias("source_id"),
            "rows", "keys", "distinct_names")
    return per(dim_customer, "dim_customer", "source_customer_id", "customer_key", "customer_name") \
        .unionByName(per(dim_product, "dim_product", "source_product_id", "product_key", "product_name"))


def normalized_name(c: Column) -> Column:
    """Upper-cased (full Unicode) with every character that is not a letter or digit removed."""
    return F.regexp_replace(F.upper(c), r"[^\p{L}\p{Nd}]", "")


def product_name_variant_groups(dim_product: DataFrame) -> DataFrame:
    named = dim_product.where(F.col("product_name").isNotNull()).select(
        normalized_name(F.col("product_name")).alias("normalized_name"),
        "product_name", "source_product_id")
    g = named.groupBy("normalized_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.array_sort(F.collect_set("product_name")).alias("names"),
        F.array_sort(F.collect_set("source_product_id")).alias("source_ids"))
    return g.where(F.size("names") >= 2)


def approx_distinct_customers_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_of_key().alias("month_start")).agg(
        approx_distinct("customer_key").cast("long").alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"))


def approx_revenue_quantiles_by_category(fact: DataFrame, dim_product: DataFrame,
                                         accuracy: int = 10000) -> DataFrame:
    joined = fact.select("product_key", "revenue").join(
        dim_product.select("product_key", "category"), "product_key", "inner")
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    g = joined.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return g.select("category", "lines",
                    *[F.col("_q")[i].cast(S.MONEY).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
