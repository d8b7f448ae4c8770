"""Upkeep of a loaded warehouse: merging duplicates, laying tables out, reconciling refreshes, dashboard totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.operators import loads, merging, totals
from quayside.plans.common import working_warehouse
from quayside.plans.warehouse_jobs import LoadParams, refresh_warehouse
from quayside.sources.warehouse import Warehouse

LOADED, ALREADY_PRESENT, REJECTED = "loaded", "already_present", "rejected"


def merge_duplicate_customers(wh: Warehouse) -> DataFrame:
    """Merge dimension rows that are the same customer and move their sales to the surviving row.

    Writes the table ``customer_survivors``, then the facts, then the dimension: stopped in between, a second run
    finds the same groups and ends the same. Returns one row per surviving customer.
    """
    dim = wh.table("dim_customer", S.DIM_CUSTOMER)
    wh.replace("customer_survivors", merging.customer_survivors(dim))
    survivors = wh.table("customer_survivors")
    wh.replace("fact_sales", merging.with_surviving_keys(wh.table("fact_sales", S.FACT_SALES), survivors))
    wh.replace("dim_customer", dim.join(survivors.where("customer_key = surviving_key"), "customer_key", "left_semi"))
    return merging.merged_customer_value(wh.table("dim_customer", S.DIM_CUSTOMER), survivors,
                                         wh.table("fact_sales", S.FACT_SALES))


def repartition_warehouse(wh: Warehouse) -> DataFrame:
    """Rewrite the facts by month and the audit trail by audited table; the rows stored in each part.

    Folders are named by columns made for that alone, so any table name keeps its own folder and every row its values.
    Facts are sorted by order within a month. Loads look for the orders they bring and so skip the other months.
    """
    month = F.expr("date_key div 100")
    folder = F.coalesce(F.concat(F.lit("table-"), F.url_encode("table_name")), F.lit("no-table"))
    facts = wh.table("fact_sales", S.FACT_SALES).withColumn("sale_month", month)
    issues = wh.table("quality_issues", S.QUALITY_ISSUES).withColumn("audited_table", folder)
    # Rebalancing gives each part few files and splits one too large for a task.
    wh.replace("fact_sales", facts.hint("rebalance", "sale_month").sortWithinPartitions("sale_month", "order_id"),
               partition_by=("sale_month",))
    wh.replace("quality_issues", issues.hint("rebalance", "audited_table"), partition_by=("audited_table",))

    def parts(name: str, schema, value) -> DataFrame:
        return (wh.table(name, schema).groupBy(value.alias("partition_value")).agg(F.count(F.lit(1)).alias("rows_stored"))
                .select(F.lit(name).alias("target_table"), "partition_value", "rows_stored"))

    return parts("fact_sales", S.FACT_SALES, month.cast("string")).unionByName(
        parts("quality_issues", S.QUALITY_ISSUES, F.col("table_name")))


def reconcile_refresh(wh: Warehouse, params: LoadParams = LoadParams()) -> DataFrame:
    """Refresh the warehouse and account for every landing row: loaded, already present or rejected.

    The three numbers of a feed are counted apart. If they don't add up to its rows, this raises an error.
    """
    customers, products, facts = (wh.table(name, schema) for name, schema in [
        ("dim_customer", S.DIM_CUSTOMER), ("dim_product", S.DIM_PRODUCT), ("fact_sales", S.FACT_SALES)])
    added = {r.target_table: r.rows_added for r in refresh_warehouse(wh, params).collect()}

    staged = wh.table("staged_customers")
    blocked = loads.customer_block_list(wh.table("quality_issues", S.QUALITY_ISSUES),
                                        wh.spark.createDataFrame([], "record_id string, rule_violated string"))
    bad_customers = loads.quarantine_customers(staged, blocked)
    clean_customers = staged.join(blocked, "customer_id", "left_anti")
    checked = wh.table("staged_products")
    bad_product = F.col("product_id").isNull() | loads.product_is_rejected()
    judged = wh.table("checked_sales")
    known = facts.select("order_id", "product_key")
    outcomes = {
        "landing_customers": (added["dim_customer"], clean_customers.join(
            customers, F.col("customer_id") == customers["source_customer_id"], "left_semi"), bad_customers),
        "landing_products": (added["dim_product"], checked.where(~bad_product).join(
            products, F.col("product_id") == products["source_product_id"], "left_semi"), checked.where(bad_product)),
        "landing_sales": (added["fact_sales"], judged.where(F.size("reasons") == 0).join(
            known, ["order_id", "product_key"], "left_semi"), judged.where(F.size("reasons") > 0)),
    }
    rows = []
    for feed, (loaded, present, rejected) in outcomes.items():
        lines = {LOADED: loaded, ALREADY_PRESENT: present.count(), REJECTED: rejected.count()}
        delivered = wh.table(feed).count()
        if sum(lines.values()) != delivered:
            raise ValueError(f"{feed} has {delivered} rows, but {lines} were accounted for")
        rows += [(feed, outcome, n) for outcome, n in lines.items()]
    return wh.spark.createDataFrame(rows, "feed string, outcome string, lines bigint")


def refresh_dashboard_totals(wh: Warehouse) -> DataFrame:
    """Bring the dashboard totals up to date from the facts and issues that came since the last call.

    Keys only ever grow, so rows beyond the last keys counted are new. These keys are stored in the same
    write as the totals: a call that stopped or that finds nothing new changes nothing.
    """
    months = wh.table("dashboard_months", S.MONTHLY_TOTALS)
    last = months.agg(F.max("last_sales_key").alias("sales_key"), F.max("last_issue_id").alias("issue_id")).first()

    def new_rows(name: str, schema, key: str) -> DataFrame:
        rows = wh.table(name, schema)
        return rows if last[key] is None else rows.where(F.col(key) > last[key])

    new = totals.monthly_totals(new_rows("fact_sales", S.FACT_SALES, "sales_key"),
                                new_rows("quality_issues", S.QUALITY_ISSUES, "issue_id"))
    wh.replace("dashboard_months", totals.merged_totals(months.unionByName(new)))
    return totals.dashboard_totals(wh.table("dashboard_months", S.MONTHLY_TOTALS))


# ---- jobs over a tables folder ------------------------------------------

def merge_duplicate_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_duplicate_customers(working_warehouse(spark, root))


def repartition_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    return repartition_warehouse(working_warehouse(spark, root))


def reconcile_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_refresh(working_warehouse(spark, root))
