"""The loads: customer, product and sales loads, the refresh and the health check.

Each load is a logged run against a :class:`~quayside.sources.warehouse.Warehouse`:
it appends a ``RUNNING`` event, stages the feed (replacing the staged
table), logs this run's rule hits, appends the accepted new rows to its
dimension or fact table with fresh surrogate keys, and ends with a
``SUCCESS`` event holding the processed and rejected counts. On any error it
logs a ``FAILED`` event and an error row, then re-raises; writes that
already committed stay.

Only scalars (maximum keys, counts) come back to the driver. Staged rows are
written once and read back, and new rows are checkpointed before they are
appended, so a load never re-evaluates a plan over a table it has just
changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.functions.dates import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START
from quayside.operators import loads, rules
from quayside.operators.calendar import build_calendar
from quayside.operators.reports import health_counts
from quayside.operators.rules import HIT_COLUMNS, SalesCheck
from quayside.operators.staging import stage_customers, stage_products, stage_sales
from quayside.plans.common import AS_OF, working_warehouse
from quayside.sources.runbook import RunBook, max_value
from quayside.session import stored
from quayside.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadParams:
    as_of: dt.datetime = AS_OF
    calendar_start: dt.date = DEFAULT_CALENDAR_START
    calendar_end: dt.date = DEFAULT_CALENDAR_END
    cost_ratio: Decimal | None = loads.DEFAULT_COST_RATIO
    null_blocks_all: bool = False

    @property
    def sales_check(self) -> SalesCheck:
        return SalesCheck(self.as_of.date(), self.calendar_start, self.calendar_end)


@dataclass
class LoadResult:
    run_id: int
    appended: DataFrame
    rows_added: int
    hits_logged: int
    extra: dict = field(default_factory=dict)


def _logged(wh: Warehouse, procedure: str, table_name: str, body):
    book = RunBook(wh)
    run_id = book.start(procedure)
    try:
        return body(book, run_id)
    except Exception as exc:
        book.fail(run_id, procedure, str(exc), table_name)
        raise


def _count(path_df: DataFrame) -> int:
    return int(path_df.count())


def load_customers(wh: Warehouse, params: LoadParams = LoadParams()) -> LoadResult:
    """Stage, check, log and append new clean customers (insert-only, rejected by id for good)."""
    def body(book: RunBook, run_id: int) -> LoadResult:
        spark = wh.spark
        wh.replace("staged_customers", stage_customers(wh.table("landing_customers")))
        staged = wh.table("staged_customers")
        hits = rules.customer_load_hits(staged).select(*HIT_COLUMNS)
        hits_path = book.log_issues(hits, run_id, params.as_of)
        issues = wh.table("quality_issues", S.QUALITY_ISSUES)
        dim = wh.table("dim_customer", S.DIM_CUSTOMER)
        no_hits = spark.createDataFrame([], "record_id string, rule_violated string")
        blocked = loads.customer_block_list(issues, no_hits)
        accepted = loads.accept_customers(staged, blocked, dim)
        if params.null_blocks_all and loads.has_null_customer_record(issues, no_hits):
            accepted = accepted.limit(0)
        new_rows = loads.new_customer_rows(accepted, max_value(dim, "customer_key"))
        path = wh.append("dim_customer", new_rows)
        appended = spark.read.parquet(path)
        processed = staged.count()
        rejected = (issues.where((F.col("table_name") == S.STG_CUSTOMERS)
                                 & F.col("record_id").isNotNull())
                    .agg(F.count_distinct("record_id")).first()[0])
        book.succeed(run_id, S.PROC_CUSTOMERS, processed, rejected)
        return LoadResult(run_id, appended, appended.count(),
                          spark.read.parquet(hits_path).count())
    return _logged(wh, S.PROC_CUSTOMERS, S.STG_CUSTOMERS, body)


def reload_corrected_customers(wh: Warehouse) -> LoadResult:
    """Load flagged customers whose latest record breaks no rule any more.

    Only the latest row of each customer is judged. The run log counts the flagged
    customers not loaded yet as processed, and those still breaking a rule as rejected.
    """
    def body(book: RunBook, run_id: int) -> LoadResult:
        values = loads.CUSTOMER_RANK[1:]
        latest = stored(stage_customers(wh.table("landing_customers")).where("customer_id is not null")
                        .groupBy("customer_id").agg(F.max(F.struct("landed_at", *values)).alias("row"))
                        .select("customer_id", *[f"row.{c}" for c in values]), "latest-customers")
        issues, dim = wh.table("quality_issues", S.QUALITY_ISSUES), wh.table("dim_customer", S.DIM_CUSTOMER)
        flagged = loads.customer_block_list(issues, wh.spark.createDataFrame([], "record_id string, rule_violated string"))
        waiting = (latest.join(flagged, "customer_id", "left_semi")
                   .join(dim.select(F.col("source_customer_id").alias("customer_id")), "customer_id", "left_anti"))
        hits = rules.customer_load_hits(latest).select("customer_id")
        corrected = waiting.join(hits, "customer_id", "left_anti")
        n_waiting = _count(waiting)
        path = wh.append("dim_customer", loads.new_customer_rows(corrected, max_value(dim, "customer_key")))
        appended = wh.spark.read.parquet(path)
        added = _count(appended)
        book.succeed(run_id, S.PROC_RELOAD_CUSTOMERS, n_waiting, n_waiting - added)
        return LoadResult(run_id, appended, added, 0)
    return _logged(wh, S.PROC_RELOAD_CUSTOMERS, S.STG_CUSTOMERS, body)


def load_products(wh: Warehouse, params: LoadParams = LoadParams()) -> LoadResult:
    """Stage, check price and category, log hits (warnings too) and append new valid products."""
    def body(book: RunBook, run_id: int) -> LoadResult:
        spark = wh.spark
        wh.replace("staged_products", stage_products(wh.table("landing_products"), keep_raw=True))
        checked = wh.table("staged_products")
        hits = loads.product_hits_for_log(checked).select(*HIT_COLUMNS)
        hits_path = book.log_issues(hits, run_id, params.as_of)
        dim = wh.table("dim_product", S.DIM_PRODUCT)
        accepted = loads.accept_products(checked, dim)
        new_rows = loads.new_product_rows(accepted, max_value(dim, "product_key"))
        path = wh.append("dim_product", new_rows)
        appended = spark.read.parquet(path)
        processed = checked.count()
        rejected = checked.where(F.col("product_id").isNull() | loads.product_is_rejected()).count()
        book.succeed(run_id, S.PROC_PRODUCTS, processed, rejected)
        return LoadResult(run_id, appended, appended.count(),
                          spark.read.parquet(hits_path).count())
    return _logged(wh, S.PROC_PRODUCTS, S.STG_PRODUCTS, body)


def load_sales(wh: Warehouse, params: LoadParams = LoadParams()) -> LoadResult:
    """Stage and check order lines, look up keys, derive amounts and append new facts."""
    check = params.sales_check

    def body(book: RunBook, run_id: int) -> LoadResult:
        spark = wh.spark
        wh.replace("staged_sales", stage_sales(wh.table("landing_sales"), keep_raw=True))
        staged = wh.table("staged_sales")
        # The dimension lookups and the verdict are computed once and stored;
        # hits, new facts and counts then read the stored rows.
        checked = loads.check_sales(staged, wh.table("dim_customer", S.DIM_CUSTOMER),
                                    wh.table("dim_product", S.DIM_PRODUCT))
        wh.replace("checked_sales", checked.withColumn("reasons", loads.sales_reasons(check)))
        judged = wh.table("checked_sales")
        hits = loads.sales_rule_hits(judged, check).select(*HIT_COLUMNS)
        hits_path = book.log_issues(hits, run_id, params.as_of)
        accepted = judged.where(F.size("reasons") == 0).drop("reasons")
        counts = judged.agg(F.count(F.lit(1)).alias("processed"), F.count_if(F.size("reasons") > 0).alias("rejected"),
                            F.min("order_id").alias("first"), F.max("order_id").alias("last")).first()
        facts = wh.table("fact_sales", S.FACT_SALES)
        # Facts sorted by order are read only where these orders can be.
        same_orders = facts.where(F.col("order_id").between(F.lit(counts["first"]), F.lit(counts["last"])))
        fresh = loads.skip_loaded_facts(loads.fact_amounts(accepted, params.cost_ratio), same_orders)
        new_rows = loads.new_fact_rows(fresh, max_value(facts, "sales_key"))
        path = wh.append("fact_sales", new_rows)
        appended = spark.read.parquet(path)
        book.succeed(run_id, S.PROC_SALES, int(counts.processed), int(counts.rejected))
        return LoadResult(run_id, appended, appended.count(),
                          spark.read.parquet(hits_path).count())
    return _logged(wh, S.PROC_SALES, S.STG_SALES, body)


def refresh_warehouse(wh: Warehouse, params: LoadParams = LoadParams()) -> DataFrame:
    """Customer, product and sales loads in order, logged together as one refresh run.

    The sales load sees the dimensions the first two loads just extended.
    Stops at the first failed load and raises. Returns rows added per table.
    """
    def body(book: RunBook, run_id: int) -> DataFrame:
        results = {
            "dim_customer": load_customers(wh, params),
            "dim_product": load_products(wh, params),
            "fact_sales": load_sales(wh, params),
        }
        issues = sum(r.hits_logged for r in results.values())
        added = sum(r.rows_added for r in results.values())
        book.succeed(run_id, S.PROC_REFRESH, added, issues)
        rows = [(name, r.rows_added) for name, r in results.items()] + [("quality_issues", issues)]
        return wh.spark.createDataFrame(rows, "target_table string, rows_added bigint")
    return _logged(wh, S.PROC_REFRESH, None, body)


def rebuild_calendar(wh: Warehouse, start: dt.date = DEFAULT_CALENDAR_START,
                     end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    wh.replace("dim_date", build_calendar(wh.spark, start, end))
    return wh.table("dim_date")


def warehouse_health(wh: Warehouse) -> DataFrame:
    return health_counts(wh.table("fact_sales", S.FACT_SALES),
                         wh.table("dim_customer", S.DIM_CUSTOMER),
                         wh.table("dim_product", S.DIM_PRODUCT),
                         wh.table("quality_issues", S.QUALITY_ISSUES))


def refresh_and_health_check(wh: Warehouse, params: LoadParams = LoadParams()) -> DataFrame:
    """Rebuild the calendar, refresh, then count facts, customers, products and issues.

    The full issue list is exposed as the view ``issue_detail``.
    """
    rebuild_calendar(wh, params.calendar_start, params.calendar_end)
    refresh_warehouse(wh, params)
    wh.table("quality_issues", S.QUALITY_ISSUES).createOrReplaceTempView("issue_detail")
    return warehouse_health(wh)


# ---- jobs over a tables folder ------------------------------------------

def load_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the customer load on a working warehouse seeded from ``root``; the appended rows."""
    return load_customers(working_warehouse(spark, root)).appended


def reload_corrected_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Load corrected customers into a working warehouse seeded from ``root``; the appended rows."""
    return reload_corrected_customers(working_warehouse(spark, root)).appended


def load_products_job(spark: SparkSession, root: str) -> DataFrame:
    return load_products(working_warehouse(spark, root)).appended


def load_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return load_sales(working_warehouse(spark, root)).appended


def refresh_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_warehouse(working_warehouse(spark, root))


def refresh_and_health_check_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_and_health_check(working_warehouse(spark, root))


def close_interrupted_refresh(wh: Warehouse, at: dt.datetime | None = None) -> DataFrame:
    """Close the runs of a refresh that stopped part-way as FAILED.

    The stopped attempt is the latest refresh run with a RUNNING event and no
    end; it and every run that started with or after it and never ended get
    a FAILED event. Returns the closed runs.
    """
    from quayside.operators.audit import interrupted_runs
    from quayside.sources.runbook import utc_now
    at = at or utc_now()
    events = wh.table("run_events", S.RUN_EVENTS)
    open_runs = interrupted_runs(events, at)
    last_refresh = open_runs.where(F.col("procedure_name") == S.PROC_REFRESH) \
        .agg(F.max("started_at")).first()[0]
    if last_refresh is None:
        return open_runs.limit(0)
    stopped = open_runs.where(F.col("started_at") >= F.lit(last_refresh))
    base = max_value(events, "event_id")
    failed = stopped.select(
        (F.lit(base) + F.row_number().over(Window.orderBy("run_id"))).cast("long").alias("event_id"),
        "run_id", "procedure_name", F.lit(S.STATUS_FAILED).alias("status"),
        F.lit(at).cast("timestamp_ntz").alias("event_time"),
        F.lit(None).cast("long").alias("rows_processed"), F.lit(None).cast("long").alias("rows_rejected"))
    wh.append("run_events", failed)
    return stopped


def resume_refresh(wh: Warehouse, params: LoadParams = LoadParams()) -> DataFrame:
    """Finish a refresh that stopped part-way so the warehouse ends as after one refresh.

    Closes the stopped runs as FAILED, then runs a new refresh. Writes the
    stopped attempt never committed are invisible (see the warehouse's commit
    markers), and every load is insert-only, so rows the attempt did commit
    are skipped rather than loaded twice.
    """
    close_interrupted_refresh(wh)
    return refresh_warehouse(wh, params)
