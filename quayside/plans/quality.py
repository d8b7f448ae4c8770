"""Quality jobs: rule hits, quarantines and audit-trail reports.

Each function takes a Spark session and the folder holding the tables and
returns the result as a DataFrame (plus any side effect its docstring names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.functions.text import parse_int, parse_iso_date
from quayside.operators import audit, identity, loads, rules
from quayside.operators.rules import HIT_COLUMNS
from quayside.operators.staging import stage_customers, stage_products, stage_sales
from quayside.operators.surges import issue_surges
from quayside.plans.common import SALES_CHECK, table, working_warehouse


# ---- rule hits ---------------------------------------------------------

def customer_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Email, phone-length and duplicate-name hits of the customer feed."""
    staged = stage_customers(table(spark, root, "landing_customers"))
    return rules.customer_rule_hits(staged).select(*HIT_COLUMNS)


def product_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Product hits with the severity that decides whether the row is kept."""
    checked = stage_products(table(spark, root, "landing_products"), keep_raw=True)
    return rules.product_rule_hits(checked).select(
        "table_name", "record_id", "rule_violated", "severity", "bad_value")


def checked_sales(spark: SparkSession, root: str) -> DataFrame:
    staged = stage_sales(table(spark, root, "landing_sales"), keep_raw=True)
    return loads.check_sales(staged, table(spark, root, "dim_customer"),
                             table(spark, root, "dim_product"))


def sales_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, date, orphan, unknown-product and price hits of the order-line feed."""
    return loads.sales_rule_hits(checked_sales(spark, root), SALES_CHECK).select(*HIT_COLUMNS)


def overlong_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged text wider than its staging column, customers and products."""
    cust = rules.overlong_values(stage_customers(table(spark, root, "landing_customers")),
                                 S.CUSTOMER_WIDTHS, S.STG_CUSTOMERS, "customer_id")
    prod = rules.overlong_values(stage_products(table(spark, root, "landing_products")),
                                 S.PRODUCT_WIDTHS, S.STG_PRODUCTS, "product_id")
    cols = ["table_name", "column_name", "record_id", "value_length", "value", "batch_id"]
    return cust.select(*cols).unionByName(prod.select(*cols))


# ---- customers: this run's decision -----------------------------------

def _customer_decision(spark: SparkSession, root: str):
    staged = stage_customers(table(spark, root, "landing_customers"))
    hits = rules.customer_load_hits(staged)
    history = table(spark, root, "quality_issues")
    return staged, hits, history


def customer_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers that will not load, with their reasons.

    Also writes them to the ``rejected_customers`` table of a working warehouse.
    """
    staged, hits, history = _customer_decision(spark, root)
    rejected = loads.quarantine_customers(staged, loads.customer_block_list(history, hits))
    wh = working_warehouse(spark, root)
    wh.replace("rejected_customers", rejected)
    return wh.table("rejected_customers")


def customer_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The processed and rejected counts the customer load logs."""
    staged, hits, history = _customer_decision(spark, root)
    ids = (history.where(F.col("table_name") == S.STG_CUSTOMERS).select("record_id")
           .unionByName(hits.select("record_id")).where(F.col("record_id").isNotNull()))
    processed = staged.select(F.lit(1).alias("p"), F.lit(None).cast("string").alias("record_id"))
    both = processed.unionByName(ids.select(F.lit(0).alias("p"), "record_id"))
    return both.agg(F.sum("p").cast("long").alias("rows_processed"),
                    F.count_distinct("record_id").cast("long").alias("rows_rejected")) \
        .select(F.coalesce("rows_processed", F.lit(0)).cast("long").alias("rows_processed"),
                "rows_rejected")


def customers_blocked_by_history(spark: SparkSession, root: str) -> DataFrame:
    """Clean-today customer ids that stay blocked by an issue from an earlier run."""
    staged, hits, history = _customer_decision(spark, root)
    ids = staged.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    flagged_now = hits.select(parse_int("record_id").alias("customer_id")) \
        .where(F.col("customer_id").isNotNull()).distinct()
    past = (history.where(F.col("table_name") == S.STG_CUSTOMERS)
            .select(parse_int("record_id").alias("customer_id"), "rule_violated", "detected_date")
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.array_sort(F.collect_set("rule_violated")).alias("old_rules"),
                F.max("detected_date").alias("last_detected")))
    return (ids.join(flagged_now, "customer_id", "left_anti")
            .join(past, "customer_id", "inner"))


# ---- products: this run's decision -------------------------------------

PRODUCT_QUARANTINE_COLUMNS = ["product_id", "clean_product_name", "category", "category_missing",
                              "standard_price", "batch_id", "landed_at", "raw_price_text", "reasons"]


def product_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Staged products the product load rejects (unparsed id, bad price, overlong text).

    Each row carries its sorted reasons; a missing category is only a warning
    and does not quarantine. Also written to the ``rejected_products`` table
    of a working warehouse, for review and repair.
    """
    checked = stage_products(table(spark, root, "landing_products"), keep_raw=True)
    rejected = loads.quarantine_products(checked).select(*PRODUCT_QUARANTINE_COLUMNS)
    wh = working_warehouse(spark, root)
    wh.replace("rejected_products", rejected)
    return wh.table("rejected_products")


# ---- sales: this run's decision ---------------------------------------

def _sales_split(spark: SparkSession, root: str):
    return loads.split_sales(checked_sales(spark, root), SALES_CHECK)


STAGED_SALES_COLUMNS = ["order_id", "customer_id", "product_id", "sale_date", "quantity",
                        "unit_price", "batch_id", "landed_at"]


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Staged order lines that will not load, each with every rule it breaks.

    Also writes them to the ``rejected_sales`` table of a working warehouse.
    """
    _, rejected = _sales_split(spark, root)
    wh = working_warehouse(spark, root)
    wh.replace("rejected_sales", rejected.select(*STAGED_SALES_COLUMNS, "reasons"))
    return wh.table("rejected_sales")


def rejected_sales_value(spark: SparkSession, root: str) -> DataFrame:
    """Sales value the rules hold back, per rejection reason."""
    _, rejected = _sales_split(spark, root)
    q, p = F.col("quantity"), F.col("unit_price")
    valued = q.isNotNull() & p.isNotNull() & (q > 0) & (p > 0)
    per_reason = rejected.select(F.explode("reasons").alias("reason"), q, p, valued.alias("valued"))
    return per_reason.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valued").alias("valued_lines"),
        F.coalesce(F.sum(F.when(F.col("valued"), q * p)), F.lit(0))
        .cast("decimal(38,2)").alias("held_back_value"))


def sales_rejection_rate_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per landing batch: staged rows, rejected rows, rate and the most frequent rule."""
    judged = checked_sales(spark, root).withColumn("reasons", loads.sales_reasons(SALES_CHECK))
    hits = [F.struct((-F.count_if(F.array_contains("reasons", r.label))).alias("minus_hits"), F.lit(r.label).alias("rule"))
            for r in rules.sales_rules(SALES_CHECK)]
    per_batch = judged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.size("reasons") > 0).alias("rejected"),
        F.array(*hits).alias("hits"))
    top = F.array_min(F.filter("hits", lambda h: h["minus_hits"] < 0))
    return per_batch.select("batch_id", "staged", "rejected",
                            (F.col("rejected") / F.col("staged")).cast("double").alias("rejection_rate"),
                            top["rule"].alias("top_rule"))


def _unknown_ids(spark: SparkSession, root: str, raw_col: str, id_name: str,
                 dim_name: str, dim_col: str) -> DataFrame:
    """Ids of order lines (staged as in stage_sales) that no dimension row carries."""
    landing = table(spark, root, "landing_sales")
    staged = landing.select(parse_int(raw_col).alias(id_name),
                            parse_int("raw_order_id").alias("order_id"),
                            parse_iso_date("raw_sale_date").alias("sale_date"),
                            F.col(raw_col))
    known = table(spark, root, dim_name).select(F.col(dim_col).alias(id_name)) \
        .where(F.col(id_name).isNotNull())
    orphans = staged.where(F.col(id_name).isNotNull()).join(known, id_name, "left_anti")
    return orphans.groupBy(id_name).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.array_sort(F.collect_set(raw_col)).alias("raw_spellings"))


def orphan_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids used by order lines but missing from the customer dimension."""
    return _unknown_ids(spark, root, "raw_customer_id", "customer_id",
                        "dim_customer", "source_customer_id")


def unknown_product_ids(spark: SparkSession, root: str) -> DataFrame:
    """Product ids used by order lines but missing from the product dimension.

    One row per id with its lines, distinct orders, first and last sale date
    and the raw spellings that parsed to it: the master data to chase.
    """
    return _unknown_ids(spark, root, "raw_product_id", "product_id",
                        "dim_product", "source_product_id")


# ---- audit-trail reports -----------------------------------------------

def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violations per table, rule and detection day; exposed as the view ``quality_summary``."""
    summary = audit.quality_summary(table(spark, root, "quality_issues"))
    summary.createOrReplaceTempView("quality_summary")
    return summary


def total_issues_by_rule(spark: SparkSession, root: str) -> DataFrame:
    return audit.total_issues_by_rule(audit.quality_summary(table(spark, root, "quality_issues")))


def issue_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every audit row, unchanged."""
    return table(spark, root, "quality_issues").select(*S.QUALITY_ISSUES.fieldNames())


def null_record_id_issues(spark: SparkSession, root: str) -> DataFrame:
    return audit.null_record_id_issues(table(spark, root, "quality_issues"))


def repeat_offender_records(spark: SparkSession, root: str) -> DataFrame:
    return audit.repeat_offender_records(table(spark, root, "quality_issues"))


def top_bad_values_by_rule(spark: SparkSession, root: str) -> DataFrame:
    return audit.top_bad_values_by_rule(table(spark, root, "quality_issues"))


def approx_flagged_records_by_rule_month(spark: SparkSession, root: str) -> DataFrame:
    return audit.approx_flagged_records_by_rule_month(table(spark, root, "quality_issues"))


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids grouped transitively through a shared valid phone, valid email or name."""
    staged = stage_customers(table(spark, root, "landing_customers"))
    return identity.customer_identity_groups(staged)


def issue_surges_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Alarms at the runs where a rule's issues climb above their usual level."""
    return issue_surges(table(spark, root, "quality_issues"))
