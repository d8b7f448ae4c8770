"""Batch-by-batch loads: replay landing batches in order as daily runs would.

:func:`replay_loads` runs any of the customer, product and sales loads over
every landing batch present in its inputs, as if each batch had been loaded
by its own run in ascending batch order (see
:mod:`quayside.operators.replay`), and writes the result like the real loads
do: one customer/product/sales run per batch (and, for a refresh, one
refresh run around them), each batch's hits in the audit table, and the new
dimension and fact rows with surrogate keys continuing across batches.

Every write carries a tag, so calling it again with the same tag (as a
restarted stream does for its last micro-batch) writes nothing twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.operators import replay
from quayside.operators.keys import number_rows
from quayside.operators.staging import stage_customers, stage_products, stage_sales
from quayside.plans.common import working_warehouse
from quayside.plans.warehouse_jobs import LoadParams
from quayside.sources.runbook import max_value
from quayside.sources.warehouse import Warehouse

B = "batch_id"
CUSTOMERS, PRODUCTS, SALES = "customers", "products", "sales"
PROCEDURES = {CUSTOMERS: S.PROC_CUSTOMERS, PRODUCTS: S.PROC_PRODUCTS, SALES: S.PROC_SALES}
TARGETS = {CUSTOMERS: "dim_customer", PRODUCTS: "dim_product", SALES: "fact_sales"}


@dataclass(frozen=True)
class ReplayInput:
    customers: DataFrame | None = None
    products: DataFrame | None = None
    sales: DataFrame | None = None


def replay_loads(wh: Warehouse, landing: ReplayInput, params: LoadParams = LoadParams(),
                 tag: str | None = None, as_refresh: bool = False) -> DataFrame:
    """Load every landing batch of the given feeds in batch order; rows added per batch.

    Returns (batch_id, target_table, rows_added), written to the table
    ``replay_summary``. Pass the ``tag`` of an interrupted call to finish that call;
    without one every call loads anew.
    """
    tag = tag or f"replay-{uuid.uuid4().hex[:12]}"
    # The state is read as it was before any write of this call: a call
    # repeated after a stop part-way recomputes exactly what the first one
    # did, and its already committed writes are then skipped by tag.
    spark = wh.spark
    before = f"{tag}-"
    history = wh.table("quality_issues", S.QUALITY_ISSUES, before)
    dim_c = wh.table("dim_customer", S.DIM_CUSTOMER, before)
    dim_p = wh.table("dim_product", S.DIM_PRODUCT, before)
    facts = wh.table("fact_sales", S.FACT_SALES, before)
    results: dict[str, dict[str, DataFrame]] = {}
    staged: dict[str, DataFrame] = {}
    if landing.customers is not None:
        wh.replace("staged_customers", stage_customers(landing.customers), tag=f"{tag}-stage")
        staged[CUSTOMERS] = wh.table("staged_customers")
    if landing.products is not None:
        wh.replace("staged_products", stage_products(landing.products, keep_raw=True), tag=f"{tag}-stage")
        staged[PRODUCTS] = wh.table("staged_products")
    if landing.sales is not None:
        wh.replace("staged_sales", stage_sales(landing.sales, keep_raw=True), tag=f"{tag}-stage")
        staged[SALES] = wh.table("staged_sales")
    if not staged:
        raise ValueError("nothing to replay")
    # Every batch present in any feed gets a run of every load, as a refresh would.
    batches = None
    for df in staged.values():
        batches = df.select(B) if batches is None else batches.unionByName(df.select(B))
    batches = batches.distinct().checkpoint(eager=True)
    if CUSTOMERS in staged:
        results[CUSTOMERS] = replay.replay_customers(
            staged[CUSTOMERS], history, dim_c, max_value(dim_c, "customer_key"), batches)
    if PRODUCTS in staged:
        results[PRODUCTS] = replay.replay_products(
            staged[PRODUCTS], dim_p, max_value(dim_p, "product_key"), batches)
    if SALES in staged:
        results[SALES] = replay.replay_sales(
            staged[SALES], dim_c, dim_p, facts, params.sales_check, max_value(facts, "sales_key"),
            new_customers=results.get(CUSTOMERS, {}).get("new_rows"),
            new_products=results.get(PRODUCTS, {}).get("new_rows"),
            cost_ratio=params.cost_ratio, batches=batches)

    # One run per batch and load (plus a refresh run), numbered after the current maximum.
    loads_in_order = [k for k in (CUSTOMERS, PRODUCTS, SALES) if k in results]
    procs = ([S.PROC_REFRESH] if as_refresh else []) + [PROCEDURES[k] for k in loads_in_order]
    # Run numbers follow batch order: a window over one row per batch.
    batches = batches.withColumn("_k", F.row_number().over(Window.orderBy(B)) - 1)
    events = wh.table("run_events", S.RUN_EVENTS, before)
    run_base, event_base = max_value(events, "run_id"), max_value(events, "event_id")
    procs_col = F.array(*[F.struct(F.lit(j).alias("j"), F.lit(p).alias("procedure_name"))
                          for j, p in enumerate(procs)])
    runs = batches.select(B, "_k", F.inline(procs_col)).withColumn(
        "run_id", (F.lit(run_base + 1) + F.col("_k") * len(procs) + F.col("j")).cast("long"))
    runs = runs.checkpoint(eager=True)

    # Audit rows, each batch's hits under that batch's run.
    hits = None
    for k in loads_in_order:
        h = results[k]["hits"].join(
            runs.where(F.col("procedure_name") == PROCEDURES[k]).select(B, "run_id"), B)
        h = h.select("run_id", "table_name", "record_id", "rule_violated", "bad_value")
        hits = h if hits is None else hits.unionByName(h)
    issue_base = max_value(history, "issue_id")
    issues = hits.select(
        "run_id", "table_name", F.col("record_id").cast("string"), "rule_violated",
        F.col("bad_value").cast("string"), F.lit(params.as_of).cast("timestamp_ntz").alias("detected_date"))
    issues_path = wh.append("quality_issues", number_rows(issues, issue_base, "issue_id"), tag=f"{tag}-issues")

    # New dimension and fact rows.
    summary = None
    for k in loads_in_order:
        new_rows = results[k]["new_rows"]
        target = TARGETS[k]
        wh.append(target, new_rows.drop(B), tag=f"{tag}-rows")
        counted = new_rows.groupBy(B).agg(F.count(F.lit(1)).alias("rows_added")) \
            .select(B, F.lit(target).alias("target_table"), "rows_added")
        summary = counted if summary is None else summary.unionByName(counted)
    logged = spark.read.schema(S.QUALITY_ISSUES).parquet(issues_path)
    issue_counts = (logged.join(runs.select("run_id", B), "run_id").groupBy(B)
                    .agg(F.count(F.lit(1)).alias("rows_added"))
                    .select(B, F.lit("quality_issues").alias("target_table"), "rows_added"))
    summary = summary.unionByName(issue_counts)

    # Run events: RUNNING then SUCCESS for every run, counts from the replay.
    counts = None
    for k in loads_in_order:
        c = results[k]["runs"].select(B, F.lit(PROCEDURES[k]).alias("procedure_name"),
                                      "rows_processed", "rows_rejected")
        counts = c if counts is None else counts.unionByName(c)
    at = F.lit(params.as_of).cast("timestamp_ntz")
    ends = runs.join(counts, [B, "procedure_name"], "left")
    if as_refresh:
        per_batch = summary.groupBy(B).agg(
            F.sum(F.when(F.col("target_table") != "quality_issues", F.col("rows_added"))).alias("_added"),
            F.sum(F.when(F.col("target_table") == "quality_issues", F.col("rows_added"))).alias("_issues"))
        ends = ends.join(per_batch, B, "left").select(
            *[c for c in ends.columns if c not in ("rows_processed", "rows_rejected")],
            F.when(F.col("procedure_name") == S.PROC_REFRESH, F.coalesce("_added", F.lit(0)))
            .otherwise(F.col("rows_processed")).cast("long").alias("rows_processed"),
            F.when(F.col("procedure_name") == S.PROC_REFRESH, F.coalesce("_issues", F.lit(0)))
            .otherwise(F.col("rows_rejected")).cast("long").alias("rows_rejected"))
    seq = F.col("_k") * len(procs) + F.col("j")
    started = runs.select(
        (F.lit(event_base + 1) + seq * 2).cast("long").alias("event_id"), "run_id", "procedure_name",
        F.lit(S.STATUS_RUNNING).alias("status"), at.alias("event_time"),
        F.lit(None).cast("long").alias("rows_processed"), F.lit(None).cast("long").alias("rows_rejected"))
    finished = ends.select(
        (F.lit(event_base + 2) + seq * 2).cast("long").alias("event_id"), "run_id", "procedure_name",
        F.lit(S.STATUS_SUCCESS).alias("status"), at.alias("event_time"),
        F.col("rows_processed").cast("long"), F.col("rows_rejected").cast("long"))
    wh.append("run_events", started.unionByName(finished), tag=f"{tag}-events")
    wh.replace("replay_summary", summary, tag=f"{tag}-summary")
    return wh.table("replay_summary")


def batch_by_batch_refresh(wh: Warehouse, params: LoadParams = LoadParams(),
                           tag: str | None = None) -> DataFrame:
    """Replay the whole landing history as one refresh per batch_id, in order."""
    return replay_loads(wh, ReplayInput(wh.table("landing_customers"), wh.table("landing_products"),
                                        wh.table("landing_sales")), params, tag, as_refresh=True)


def batch_by_batch_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay every landing batch into a working warehouse seeded from ``root``.

    Returns rows added per batch and target table.
    """
    return batch_by_batch_refresh(working_warehouse(spark, root))
