"""Merged customers, laid-out tables and reconciled refreshes on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from compare import tables_dir
from quayside import schemas as S
from quayside.plans import upkeep
from quayside.plans.warehouse_jobs import load_sales, refresh_warehouse
from quayside.sources.warehouse import Warehouse

PHONE = "254712345678"
DIM = [
    (1, 10, "ANN", PHONE, "ann@x.co", "KE", True),
    (2, 11, "ANN LEE", PHONE, "lee@x.co", "UG", True),     # the phone of 1
    (3, 12, "ANNIE", None, "lee@x.co", "TZ", True),        # the email of 2, so also 1
    (4, 13, "ANN", "0712", "none", "KE", True),            # equal name, short phone and bad email: nobody's
    (5, 14, "BOB", "0712", "none", "KE", True),
    (6, 14, "ROB", None, "rob@x.co", "KE", False),         # the source id of 5
]


def fact(key, order, customer, revenue, date_key=20240315):
    return (key, order, customer, 1, date_key, 1, Decimal(revenue), None, None)


FACTS = [fact(1, 1, 1, "2.00"), fact(2, 1, 3, "3.00"), fact(3, 2, 2, "5.00", 20250230), fact(4, 3, 6, "7.00", -1), fact(5, 9, 99, "1.00", 99)]


@pytest.fixture
def wh(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replace("dim_customer", spark.createDataFrame(DIM, S.DIM_CUSTOMER))
    wh.replace("fact_sales", spark.createDataFrame(FACTS, S.FACT_SALES))
    return wh


def test_merged_customers_keep_every_fact_and_the_revenue(wh):
    want = [(1, "ANN", "KE", 3, 2, Decimal("10.00")), (4, "ANN", "KE", 1, 0, Decimal("0.00")), (5, "BOB", "KE", 2, 1, Decimal("7.00"))]
    for merged_rows in ([3, 1, 2], [1, 1, 1]):  # a second run finds nothing more to merge
        got = sorted(tuple(r) for r in upkeep.merge_duplicate_customers(wh).collect())
        assert got == [(*w[:3], n, *w[4:]) for w, n in zip(want, merged_rows, strict=True)]
        assert sorted(r.customer_key for r in wh.table("dim_customer", S.DIM_CUSTOMER).collect()) == [1, 4, 5]
        facts = {r.sales_key: r for r in wh.table("fact_sales", S.FACT_SALES).collect()}
        assert {k: r.customer_key for k, r in facts.items()} == {1: 1, 2: 1, 3: 1, 4: 5, 5: 99}
        assert all(facts[f[0]].revenue == f[6] for f in FACTS)


def test_repartitioned_tables_keep_every_value(wh, spark):
    names = ["stg_Sales", "STG_SALES", "", " ", "a/b=c %20", "é", None, "table-", "__HIVE_DEFAULT_PARTITION__", "stg_Sales"]
    issues = [(i, 1, name, None, "R", None, dt.datetime(2024, 1, 1)) for i, name in enumerate(names)]
    wh.replace("quality_issues", spark.createDataFrame(issues, S.QUALITY_ISSUES))
    before = {name: sorted(wh.table(name, schema).collect(), key=str) for name, schema in
              [("fact_sales", S.FACT_SALES), ("quality_issues", S.QUALITY_ISSUES)]}
    want = {("quality_issues", name): names.count(name) for name in names}
    want |= {("fact_sales", "202403"): 2, ("fact_sales", "202502"): 1, ("fact_sales", "0"): 2}
    for _ in range(2):
        got = upkeep.repartition_warehouse(wh).collect()
        assert {(r.target_table, r.partition_value): r.rows_stored for r in got} == want and len(got) == len(want)
        for name, rows in before.items():
            table = wh.table(name)
            assert sorted(table.collect(), key=str) == rows and table.schema == wh.table(name, getattr(S, name.upper())).schema
    months = spark.read.parquet(wh.paths("fact_sales")[-1])
    assert {r.sale_month for r in months.select("sale_month").distinct().collect()} == {202403, 202502, 0}


def test_loads_go_on_after_repartitioning(spark, tmp_path):
    odd = tables_dir("odd")
    plain, laid_out = (Warehouse(spark, str(tmp_path / name), seed=odd) for name in ("plain", "laid-out"))
    upkeep.repartition_warehouse(laid_out)
    assert load_sales(plain).rows_added == load_sales(laid_out).rows_added > 0
    assert load_sales(laid_out).rows_added == 0
    assert plain.table("fact_sales").count() == laid_out.table("fact_sales").count()


def test_every_landing_row_is_accounted_for(spark, tmp_path):
    odd = tables_dir("odd")
    wh = Warehouse(spark, str(tmp_path / "wh"), seed=odd)
    got = {(r.feed, r.outcome): r.lines for r in upkeep.reconcile_refresh(wh).collect()}
    assert len(got) == 9
    for feed in ("landing_customers", "landing_products", "landing_sales"):
        assert sum(n for (f, _), n in got.items() if f == feed) == wh.table(feed).count()
    alone = {r.target_table: r.rows_added for r in refresh_warehouse(Warehouse(spark, str(tmp_path / "b"), seed=odd)).collect()}
    assert [got[feed, "loaded"] for feed in ("landing_customers", "landing_products", "landing_sales")] == [
        alone[t] for t in ("dim_customer", "dim_product", "fact_sales")]
    again = {(r.feed, r.outcome): r.lines for r in upkeep.reconcile_refresh(wh).collect()}
    assert again["landing_sales", "loaded"] == 0
    assert again["landing_sales", "already_present"] == got["landing_sales", "already_present"] + got["landing_sales", "loaded"]


def test_unaccounted_rows_stop_the_job(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"), seed=tables_dir("odd"))
    monkeypatch.setattr(upkeep.loads, "quarantine_customers", lambda staged, blocked: staged.limit(0))
    with pytest.raises(ValueError, match="landing_customers"):
        upkeep.reconcile_refresh(wh)
