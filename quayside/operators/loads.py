"""Accept/reject decisions and the rows each load appends.

These are pure DataFrame functions; :mod:`quayside.plans.warehouse_jobs`
wires them to the warehouse tables and the run log.

* Customers are rejected by id and for good: an id logged for
  ``stg_Customers`` in any run (or this one) never loads.
* Products and sales are judged row by row on this run's hits only.
* Every load is insert-only: rows whose natural key is already loaded are
  skipped, so an immediate second run appends nothing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.functions.dates import date_key
from quayside.functions.text import int_text, parse_int
from quayside.operators.keys import assign_surrogate_keys
from quayside.operators.rules import (
    REJECT, SalesCheck, evaluate_rules, product_rules, sales_rules,
)

DEFAULT_COST_RATIO = Decimal("0.60")


# ---- customers ---------------------------------------------------------

def customer_block_list(history: DataFrame, run_hits: DataFrame) -> DataFrame:
    """Ids blocked from loading, with the sorted distinct rules logged for each.

    ``history`` is the audit table; only its ``stg_Customers`` rows count, and
    record ids that are not integers are ignored. ``run_hits`` are this run's
    customer hits. The list per id is bounded by the number of rules.
    """
    past = (history.where(F.col("table_name") == S.STG_CUSTOMERS)
            .select(parse_int("record_id").alias("customer_id"), "rule_violated"))
    now = run_hits.select(parse_int("record_id").alias("customer_id"), "rule_violated")
    return (past.unionByName(now).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.array_sort(F.collect_set("rule_violated")).alias("reasons")))


def has_null_customer_record(history: DataFrame, run_hits: DataFrame) -> bool:
    """True when some customer issue's record id is NULL or no integer (blocks all, literally read)."""
    past = history.where((F.col("table_name") == S.STG_CUSTOMERS) & parse_int("record_id").isNull())
    now = run_hits.where(parse_int("record_id").isNull())
    return bool(past.select(F.lit(1)).unionByName(now.select(F.lit(1))).limit(1).count())


def accept_customers(staged: DataFrame, blocked: DataFrame, existing: DataFrame) -> DataFrame:
    """Staged rows with an id that is neither blocked nor already in the dimension."""
    loaded = existing.select(F.col("source_customer_id").alias("customer_id")).distinct()
    return (staged.where(F.col("customer_id").isNotNull())
            .join(blocked.select("customer_id"), "customer_id", "left_anti")
            .join(loaded, "customer_id", "left_anti"))


def quarantine_customers(staged: DataFrame, blocked: DataFrame) -> DataFrame:
    """The rejected side: rows with a NULL id, or an id with logged issues, with reasons."""
    joined = staged.join(blocked, "customer_id", "left")
    reasons = F.when(F.col("customer_id").isNull(), F.array(F.lit(S.REASON_UNPARSED_ID))) \
        .otherwise(F.col("reasons"))
    return (joined.where(F.col("customer_id").isNull() | F.col("reasons").isNotNull())
            .select(*staged.columns, reasons.alias("reasons")))


CUSTOMER_RANK = ["customer_id", "clean_name", "clean_phone", "clean_email", "country"]


def new_customer_rows(accepted: DataFrame, start_key: int) -> DataFrame:
    keyed = assign_surrogate_keys(accepted.select(*CUSTOMER_RANK), CUSTOMER_RANK, start_key,
                                  "customer_key")
    return keyed.select(
        "customer_key", F.col("customer_id").alias("source_customer_id"),
        F.col("clean_name").alias("customer_name"), F.col("clean_phone").alias("phone"),
        F.col("clean_email").alias("email"), "country", F.lit(True).alias("is_active"))


# ---- products ----------------------------------------------------------

def product_is_rejected() -> Column:
    """True when the row breaks a 'reject' rule in this run."""
    reject = [r.broken for r in product_rules() if r.severity == REJECT]
    out = F.lit(False)
    for b in reject:
        out = out | F.coalesce(b, F.lit(False))
    return out


def accept_products(checked: DataFrame, existing: DataFrame) -> DataFrame:
    loaded = existing.select(F.col("source_product_id").alias("product_id")).distinct()
    return (checked.where(F.col("product_id").isNotNull() & ~product_is_rejected())
            .join(loaded, "product_id", "left_anti"))


PRODUCT_RANK = ["product_id", "clean_product_name", "category", "standard_price"]


def new_product_rows(accepted: DataFrame, start_key: int) -> DataFrame:
    keyed = assign_surrogate_keys(accepted.select(*PRODUCT_RANK), PRODUCT_RANK, start_key,
                                  "product_key")
    return keyed.select(
        "product_key", F.col("product_id").alias("source_product_id"),
        F.col("clean_product_name").alias("product_name"), "category", "standard_price")


def product_reasons() -> Column:
    """Sorted distinct reject rules the row breaks, plus 'Unparsed Id' for a NULL id.

    Warnings (a missing category) keep the row, so they are not reasons.
    """
    labels = [F.when(F.coalesce(r.broken, F.lit(False)), F.lit(r.label))
              for r in product_rules() if r.severity == REJECT]
    labels.append(F.when(F.col("product_id").isNull(), F.lit(S.REASON_UNPARSED_ID)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))


def quarantine_products(checked: DataFrame) -> DataFrame:
    """The rejected side of the product load: rows it will not load, with reasons."""
    judged = checked.withColumn("reasons", product_reasons())
    return judged.where(F.size("reasons") > 0)


def product_hits_for_log(checked: DataFrame) -> DataFrame:
    return evaluate_rules(checked, product_rules(), S.STG_PRODUCTS, int_text("product_id"))


# ---- sales -------------------------------------------------------------

def key_lookup(dim: DataFrame, source_col: str, key_col: str, id_name: str) -> DataFrame:
    """The lowest surrogate key per source id (an id loaded twice maps to its first key)."""
    return (dim.where(F.col(source_col).isNotNull())
            .groupBy(F.col(source_col).alias(id_name))
            .agg(F.min(key_col).alias(key_col)))


def check_sales(staged: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Staged sales (with raw texts) plus dimension lookups.

    Adds ``customer_key``/``product_key`` (lowest key per source id) and the
    ``has_customer``/``has_product`` flags the orphan rules read. The lookups
    are ordinary joins: adaptive execution broadcasts a dimension only once
    its measured size is under the broadcast threshold, and splits the hot
    walk-in customer's partition when it is skewed.
    """
    customers = key_lookup(dim_customer, "source_customer_id", "customer_key", "customer_id")
    products = key_lookup(dim_product, "source_product_id", "product_key", "product_id")
    return (staged.join(customers, "customer_id", "left")
            .join(products, "product_id", "left")
            .withColumn("has_customer", F.col("customer_key").isNotNull())
            .withColumn("has_product", F.col("product_key").isNotNull()))


def sales_rule_hits(checked: DataFrame, check: SalesCheck, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    return evaluate_rules(checked, sales_rules(check), S.STG_SALES, int_text("order_id"),
                          keep=list(keep))


def sales_reasons(check: SalesCheck) -> Column:
    """Sorted distinct rules the row breaks, plus what else keeps it from loading.

    That is 'Unparsed Order Id' for a NULL order id and 'Revenue Too Large' where quantity
    times price does not fit the revenue column.
    """
    labels = [F.when(F.coalesce(r.broken, F.lit(False)), F.lit(r.label)) for r in sales_rules(check)]
    labels.append(F.when(F.col("order_id").isNull(), F.lit(S.REASON_UNPARSED_ORDER_ID)))
    revenue = F.col("quantity") * F.col("unit_price")
    labels.append(F.when(revenue.isNotNull() & revenue.try_cast(S.MONEY).isNull(), F.lit(S.REASON_REVENUE_TOO_LARGE)))
    reasons = F.sort_array(F.array_distinct(F.array_compact(F.array(*labels))))
    return F.when(F.coalesce(*labels).isNull(), F.array().cast("array<string>")).otherwise(reasons)


def split_sales(checked: DataFrame, check: SalesCheck) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) order lines, judged row by row in one projection."""
    judged = checked.withColumn("reasons", sales_reasons(check))
    accepted = judged.where(F.size("reasons") == 0).drop("reasons")
    rejected = judged.where(F.size("reasons") > 0)
    return accepted, rejected


def fact_amounts(accepted: DataFrame, cost_ratio: Decimal | None = DEFAULT_COST_RATIO,
                 keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Fact columns: keys, yyyymmdd date key, revenue, cost and profit.

    revenue = quantity × unit price; cost = revenue × ratio rounded half away
    from zero to cents (NULL without a ratio); profit = revenue − cost.
    """
    revenue = (F.col("quantity") * F.col("unit_price")).try_cast(S.MONEY)
    if cost_ratio is None:
        cost = F.lit(None).cast(S.MONEY)
    else:
        cost = F.round(F.col("revenue") * F.lit(Decimal(cost_ratio)), 2).try_cast(S.MONEY)
    return (accepted.select(*keep, "order_id", "customer_key", "product_key",
                            date_key("sale_date").alias("date_key"), "quantity",
                            revenue.alias("revenue"))
            .withColumn("cost", cost)
            .withColumn("profit", (F.col("revenue") - F.col("cost")).try_cast(S.MONEY)))


FACT_RANK = ["order_id", "customer_key", "product_key", "date_key", "quantity", "revenue"]


def skip_loaded_facts(amounts: DataFrame, facts: DataFrame) -> DataFrame:
    """Drop lines whose (order_id, product_key) is already in the fact table.

    Only facts of the incoming orders can match, so the fact keys are first
    cut down to those orders with a semi join. For a daily batch the set of
    incoming order ids is small and adaptive execution broadcasts it: the
    fact table is then scanned (two columns) and filtered, never shuffled
    whole.
    """
    incoming = amounts.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    loaded = (facts.select("order_id", "product_key")
              .join(incoming, "order_id", "left_semi")
              .distinct())
    return amounts.join(loaded, ["order_id", "product_key"], "left_anti")


def new_fact_rows(fresh: DataFrame, start_key: int) -> DataFrame:
    keyed = assign_surrogate_keys(fresh, FACT_RANK, start_key, "sales_key")
    return keyed.select("sales_key", "order_id", "customer_key", "product_key", "date_key",
                        "quantity", "revenue", "cost", "profit")
