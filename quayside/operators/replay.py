"""Batch-ordered loads computed in one pass over many landing batches.

Running one load per landing batch, in order, means hundreds of small Spark
jobs, each waiting on the last. The outcome of that sequence can be computed
set-based instead, because every decision is monotone in the batch number:

* customers: an id is blocked from the first batch whose hits name it, and a
  row loads only in the first batch in which its id is still unblocked and
  not yet loaded;
* products: a row loads in the first batch where its id passes the row rules
  and is not yet loaded;
* sales: an order line loads in the first batch where its (order, product)
  pair passes every rule, with the customer lookup seeing customers loaded in
  that batch or earlier.

Surrogate keys continue across batches and rank within each batch, which is a
single global order on (batch_id, rank columns). Per-batch run counts come
from window sums over per-batch aggregates (one row per batch).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.functions.text import int_text, parse_int
from quayside.operators import loads, rules
from quayside.operators.keys import assign_surrogate_keys
from quayside.operators.rules import HIT_COLUMNS, SalesCheck, evaluate_rules, sales_rules
from quayside.session import stored

B = "batch_id"


def _first_batch(df: DataFrame, key: list[str], name: str) -> DataFrame:
    return df.groupBy(*key).agg(F.min(B).alias(name))


# ---- customers ---------------------------------------------------------

def _batches_of(staged: DataFrame, batches: DataFrame | None) -> DataFrame:
    return (batches if batches is not None else staged).select(B).distinct()


def replay_customers(staged: DataFrame, history: DataFrame, dim: DataFrame,
                     start_key: int, batches: DataFrame | None = None) -> dict[str, DataFrame]:
    """Customer loads of every batch in ``staged``, in ascending batch order.

    ``history`` and ``dim`` are the audit table and dimension before the
    first batch. ``batches`` lists every batch a run is logged for (by
    default those in ``staged``); a batch without customer rows still logs a
    run. Returns ``hits`` (with batch_id), ``new_rows`` (with batch_id, keys
    assigned) and ``runs`` (processed/rejected per batch).
    """
    # Hits feed the audit rows, the block list and the run counts: stored once.
    hits = (rules.customer_load_hits(staged, within=[B]).select(B, "customer_id", *HIT_COLUMNS)
            .checkpoint(eager=True))
    given_blocked = (history.where(F.col("table_name") == S.STG_CUSTOMERS)
                     .select(parse_int("record_id").alias("customer_id"))
                     .where(F.col("customer_id").isNotNull()))
    loaded = dim.select(F.col("source_customer_id").alias("customer_id")).where(
        F.col("customer_id").isNotNull())
    first_flag = _first_batch(hits.where(F.col("customer_id").isNotNull()), ["customer_id"], "_flagged_from")
    candidates = (staged.where(F.col("customer_id").isNotNull())
                  .join(given_blocked.unionByName(loaded).distinct(), "customer_id", "left_anti")
                  .join(first_flag, "customer_id", "left")
                  .where(F.col("_flagged_from").isNull() | (F.col(B) < F.col("_flagged_from")))
                  .drop("_flagged_from"))
    load_batch = _first_batch(candidates, ["customer_id"], "_load_batch")
    accepted = (candidates.join(load_batch, "customer_id")
                .where(F.col(B) == F.col("_load_batch")).drop("_load_batch"))
    order = [B, *loads.CUSTOMER_RANK]
    keyed = assign_surrogate_keys(accepted.select(*order), order, start_key, "customer_key")
    new_rows = keyed.select(
        B, "customer_key", F.col("customer_id").alias("source_customer_id"),
        F.col("clean_name").alias("customer_name"), F.col("clean_phone").alias("phone"),
        F.col("clean_email").alias("email"), "country", F.lit(True).alias("is_active"))
    # Rejected = distinct record-id texts logged for customers over all history so far.
    given_texts = (history.where((F.col("table_name") == S.STG_CUSTOMERS) & F.col("record_id").isNotNull())
                   .select("record_id").distinct())
    new_texts = (hits.where(F.col("record_id").isNotNull()).groupBy("record_id")
                 .agg(F.min(B).alias(B)).join(given_texts, "record_id", "left_anti"))
    base = given_texts.count()
    runs = _cumulative_runs(staged, new_texts.groupBy(B).agg(F.count(F.lit(1)).alias("_new")), base,
                            _batches_of(staged, batches))
    return {"hits": hits, "new_rows": new_rows, "runs": runs}


def _cumulative_runs(staged: DataFrame, new_per_batch: DataFrame, base_rejected: int,
                     batches: DataFrame) -> DataFrame:
    """Rows processed per batch and rejected ids counted over all history so far.

    The running sum is a window over one row per batch (a table bounded by
    the number of landing batches, not by the data).
    """
    per_batch = staged.groupBy(B).agg(F.count(F.lit(1)).alias("rows_processed"))
    w = Window.orderBy(B).rowsBetween(Window.unboundedPreceding, 0)
    return (batches.join(per_batch, B, "left").join(new_per_batch, B, "left")
            .withColumn("rows_rejected",
                        (F.lit(base_rejected) + F.sum(F.coalesce("_new", F.lit(0))).over(w)).cast("long"))
            .select(B, F.coalesce("rows_processed", F.lit(0)).cast("long").alias("rows_processed"),
                    "rows_rejected"))


def _row_runs(judged: DataFrame, rejected: Column, batches: DataFrame) -> DataFrame:
    """Rows processed and rejected per batch; a batch without rows logs 0 and 0."""
    counts = judged.groupBy(B).agg(F.count(F.lit(1)).alias("rows_processed"),
                                   F.count_if(rejected).alias("rows_rejected"))
    return batches.join(counts, B, "left").select(
        B, F.coalesce("rows_processed", F.lit(0)).cast("long").alias("rows_processed"),
        F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"))


# ---- products ----------------------------------------------------------

def replay_products(checked: DataFrame, dim: DataFrame, start_key: int,
                    batches: DataFrame | None = None) -> dict[str, DataFrame]:
    """Product loads of every batch; ``checked`` is staged products with raw price text."""
    hits = rules.product_rule_hits(checked, keep=[B]).select(B, *HIT_COLUMNS)
    loaded = dim.select(F.col("source_product_id").alias("product_id")).where(
        F.col("product_id").isNotNull()).distinct()
    candidates = (checked.where(F.col("product_id").isNotNull() & ~loads.product_is_rejected())
                  .join(loaded, "product_id", "left_anti"))
    load_batch = _first_batch(candidates, ["product_id"], "_load_batch")
    accepted = (candidates.join(load_batch, "product_id")
                .where(F.col(B) == F.col("_load_batch")).drop("_load_batch"))
    order = [B, *loads.PRODUCT_RANK]
    keyed = assign_surrogate_keys(accepted.select(*order), order, start_key, "product_key")
    new_rows = keyed.select(
        B, "product_key", F.col("product_id").alias("source_product_id"),
        F.col("clean_product_name").alias("product_name"), "category", "standard_price")
    runs = _row_runs(checked, F.col("product_id").isNull() | loads.product_is_rejected(),
                     _batches_of(checked, batches))
    return {"hits": hits, "new_rows": new_rows, "runs": runs}


# ---- sales -------------------------------------------------------------

def batch_lookup(dim: DataFrame, new_rows: DataFrame | None, source_col: str, key_col: str,
                 id_name: str) -> DataFrame:
    """Lowest key per source id and the first batch in which it is visible (0: before all)."""
    given = dim.select(F.col(source_col).alias(id_name), F.col(key_col), F.lit(None).cast("int").alias(B))
    both = given if new_rows is None else given.unionByName(
        new_rows.select(F.col(source_col).alias(id_name), F.col(key_col), F.col(B)))
    return (both.where(F.col(id_name).isNotNull()).groupBy(id_name)
            .agg(F.min(key_col).alias(key_col),
                 F.when(F.count_if(F.col(B).isNull()) > 0, F.lit(None).cast("int"))
                 .otherwise(F.min(B)).alias(f"_{id_name}_from")))


def replay_sales(staged: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                 facts: DataFrame, check: SalesCheck, start_key: int,
                 new_customers: DataFrame | None = None, new_products: DataFrame | None = None,
                 cost_ratio: Decimal | None = loads.DEFAULT_COST_RATIO,
                 batches: DataFrame | None = None) -> dict[str, DataFrame]:
    """Sales loads of every batch in ``staged`` (staged sales with raw texts).

    ``new_customers``/``new_products`` are rows loaded by earlier steps of the
    same replay (with batch_id); a sale sees them from their batch on.
    """
    customers = batch_lookup(dim_customer, new_customers, "source_customer_id", "customer_key", "customer_id")
    products = batch_lookup(dim_product, new_products, "source_product_id", "product_key", "product_id")

    def visible(from_col: str) -> F.Column:
        return F.col(from_col).isNull() | (F.col(from_col) <= F.col(B))

    joined = (staged.join(customers, "customer_id", "left")
              .join(products, "product_id", "left"))
    has_customer = F.col("customer_key").isNotNull() & visible("_customer_id_from")
    has_product = F.col("product_key").isNotNull() & visible("_product_id_from")
    checked = (joined.withColumn("has_customer", has_customer)
               .withColumn("has_product", has_product)
               .withColumn("customer_key", F.when(has_customer, F.col("customer_key")))
               .withColumn("product_key", F.when(has_product, F.col("product_key")))
               .drop("_customer_id_from", "_product_id_from"))
    # The lookups and verdict feed the hits, the new facts and the run
    # counts: stored once instead of re-joining the feed for each.
    judged = stored(checked.withColumn("reasons", loads.sales_reasons(check)), "judged-sales")
    hits = evaluate_rules(judged, sales_rules(check), S.STG_SALES, int_text("order_id"),
                          keep=[B]).select(B, *HIT_COLUMNS)
    accepted = judged.where(F.size("reasons") == 0)
    amounts = loads.fact_amounts(accepted, cost_ratio, keep=[B])
    fresh = loads.skip_loaded_facts(amounts, facts)
    load_batch = _first_batch(fresh, ["order_id", "product_key"], "_load_batch")
    kept = (fresh.join(load_batch, ["order_id", "product_key"])
            .where(F.col(B) == F.col("_load_batch")).drop("_load_batch"))
    order = [B, *loads.FACT_RANK]
    keyed = assign_surrogate_keys(kept, order, start_key, "sales_key")
    new_rows = keyed.select(B, "sales_key", "order_id", "customer_key", "product_key", "date_key",
                            "quantity", "revenue", "cost", "profit")
    runs = _row_runs(judged, F.size("reasons") > 0, _batches_of(staged, batches))
    return {"hits": hits, "new_rows": new_rows, "runs": runs}
