"""The set-based batch replay against real refreshes run one batch at a time.

Replaying landing batches in one pass must leave the warehouse exactly as a
refresh per batch, in batch order, would: the same dimension and fact rows
with the same surrogate keys, the same audit rows under the same run ids and
the same per-run counts. A replay stopped part-way and run again must end
as one uninterrupted replay.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows, tables_dir
from quayside import schemas as S
from quayside.plans.replay_jobs import batch_by_batch_refresh
from quayside.plans.warehouse_jobs import LoadParams, refresh_warehouse
from quayside.sources.warehouse import Warehouse

BATCHES = [1, 2, 3, 5, 6, 16, 20, 24]
PARAMS = LoadParams(as_of=dt.datetime(2026, 1, 1))
STATE_TABLES = ["quality_issues", "run_events", "dim_customer", "dim_product", "fact_sales"]


def at(batch: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 9, 30) + dt.timedelta(days=batch - 1)


# Made-up feed rows that cross batches: an id blocked in one batch stays
# blocked, a product rejected in one batch loads when it is re-sent clean, and
# an order line whose customer and product load only in a later batch loads in
# that batch and is skipped when it comes again.
CUSTOMERS = [
    ("900001", "ann lee", "0712345678", "bad-email", "KE", 1),
    ("900001", "ann lee", "0712345678", "ann@x.co", "KE", 2),
    ("900002", "bob m", "0712000001", "bob@x.co", "KE", 2),
    ("900002", "bob m", "0799999999", "bob@x.co", "KE", 3),
    ("900003", "cat n", "+254712000002", "cat@x.co", None, 3),
    ("900004", "cat n", "+254712000003", "cat2@x.co", " UG ", 3),
    ("900005", "dan o", "0712000004", "dan@x.co", "", 5),
]
PRODUCTS = [
    ("900001", "Widget", "Hardware", "-1.00", 1),
    ("900001", "Widget", "Hardware", "2.50", 2),
    ("900002", "Gadget", None, "4.00", 2),
]
SALES = [
    ("990001", "900002", "900001", "2025-01-01", "2", "2.50", 1),
    ("990001", "900002", "900001", "2025-01-01", "2", "2.50", 2),
    ("990001", "900002", "900001", "2025-01-01", "2", "2.50", 3),
    ("990002", "900002", "900002", "2025-01-02", "1", "4.00", 3),
    ("990002", "900005", "900002", "2025-01-02", "0", "4.00", 3),
]


def _landing(spark, odd: str, name: str, rows, schema):
    made = spark.createDataFrame([(*r[:-1], r[-1], at(r[-1])) for r in rows], schema)
    kept = spark.read.parquet(os.path.join(odd, f"{name}.parquet")) \
        .where(F.col("batch_id").isin(BATCHES))
    return kept.select(*schema.fieldNames()).unionByName(made)


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    odd = tables_dir("odd")
    folder = str(tmp_path_factory.mktemp("replay-seed"))
    landing = {
        "landing_customers": _landing(spark, odd, "landing_customers", CUSTOMERS, S.LANDING_CUSTOMERS),
        "landing_products": _landing(spark, odd, "landing_products", PRODUCTS, S.LANDING_PRODUCTS),
        "landing_sales": _landing(spark, odd, "landing_sales", SALES, S.LANDING_SALES),
    }
    for name, df in landing.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name in STATE_TABLES:
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")) \
            .write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def sequential(spark, seed, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("sequential")), seed=seed)
    landing = {n: spark.read.parquet(os.path.join(seed, f"{n}.parquet"))
               for n in ("landing_customers", "landing_products", "landing_sales")}
    present = sorted({r.batch_id for df in landing.values()
                      for r in df.select("batch_id").distinct().collect()})
    for batch in present:
        for name, df in landing.items():
            wh.replace(name, df.where(F.col("batch_id") == batch))
        refresh_warehouse(wh, PARAMS)
    return wh


@pytest.fixture(scope="module")
def replayed(spark, seed, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("replayed")), seed=seed)
    batch_by_batch_refresh(wh, PARAMS)
    return wh


@pytest.mark.parametrize("name,schema", [
    ("dim_customer", S.DIM_CUSTOMER), ("dim_product", S.DIM_PRODUCT), ("fact_sales", S.FACT_SALES)])
def test_loaded_rows_and_keys_match(sequential, replayed, name, schema):
    a = spark_rows(sequential.table(name, schema))
    b = spark_rows(replayed.table(name, schema))
    assert a == b, diff(a, b)


def test_audit_rows_match_under_same_runs(sequential, replayed):
    cols = ["run_id", "table_name", "record_id", "rule_violated", "bad_value"]
    a = spark_rows(sequential.table("quality_issues", S.QUALITY_ISSUES).select(*cols))
    b = spark_rows(replayed.table("quality_issues", S.QUALITY_ISSUES).select(*cols))
    assert a == b, diff(a, b)


def test_run_counts_match(sequential, replayed):
    cols = ["run_id", "procedure_name", "status", "rows_processed", "rows_rejected"]
    a = spark_rows(sequential.table("run_events", S.RUN_EVENTS).select(*cols))
    b = spark_rows(replayed.table("run_events", S.RUN_EVENTS).select(*cols))
    assert a == b, diff(a, b)


def test_made_up_rows_load_in_the_right_batch(replayed):
    dim = replayed.table("dim_customer", S.DIM_CUSTOMER)
    loaded = {r.source_customer_id for r in dim.where(F.col("source_customer_id") >= 900001).collect()}
    # 900001 was flagged in batch 1 and stays blocked; 900004 repeats 900003's name.
    assert loaded == {900002, 900003, 900005}
    phones = [r.phone for r in dim.where(F.col("source_customer_id") == 900002).collect()]
    assert phones == ["254712000001"]
    prices = [r.standard_price for r in replayed.table("dim_product", S.DIM_PRODUCT)
              .where(F.col("source_product_id") == 900001).collect()]
    assert [str(p) for p in prices] == ["2.50"]
    facts = replayed.table("fact_sales", S.FACT_SALES).where(F.col("order_id").isin(990001, 990002))
    assert sorted((r.order_id, r.quantity, str(r.revenue)) for r in facts.collect()) == \
        [(990001, 2, "5.00"), (990002, 1, "4.00")]


class StopsBeforeRunEvents(Warehouse):
    """A warehouse whose first write of run events fails, as a stop part-way would."""

    stopped = False

    def append(self, name, df, tag=None):
        if name == "run_events" and not self.stopped:
            self.stopped = True
            raise RuntimeError("stopped")
        return super().append(name, df, tag)


def test_replay_repeated_after_a_stop_ends_as_one_replay(spark, seed, replayed, tmp_path):
    wh = StopsBeforeRunEvents(spark, str(tmp_path / "stopped"), seed=seed)
    with pytest.raises(RuntimeError):
        batch_by_batch_refresh(wh, PARAMS, tag="batch-refresh")
    assert wh.has("fact_sales") and len(wh.tagged_paths("fact_sales", "batch-refresh")) == 1
    batch_by_batch_refresh(wh, PARAMS, tag="batch-refresh")
    for name, schema, drop in [("dim_customer", S.DIM_CUSTOMER, []), ("dim_product", S.DIM_PRODUCT, []),
                               ("fact_sales", S.FACT_SALES, []),
                               ("quality_issues", S.QUALITY_ISSUES, ["issue_id", "detected_date"]),
                               ("run_events", S.RUN_EVENTS, ["event_time"])]:
        a = spark_rows(wh.table(name, schema).drop(*drop))
        b = spark_rows(replayed.table(name, schema).drop(*drop))
        assert a == b, (name, diff(a, b))
