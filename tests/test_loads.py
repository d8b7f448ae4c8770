"""The customer, product and sales loads on a small made-up warehouse.

The seed holds only landing rows (all other tables start empty), so every
key, audit row and run event below comes from the loads themselves.
"""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.plans.warehouse_jobs import LoadParams, load_customers, load_products, load_sales
from quayside.sources.warehouse import Warehouse

PARAMS = LoadParams(as_of=dt.datetime(2026, 1, 1))
LANDED = dt.datetime(2025, 6, 1, 8, 0)

# Made-up feed rows, odd ones included.
CUSTOMERS = [
    ("3", " ann lee ", "0712345678", "Ann@X.co", " KE ", 1, LANDED),
    ("1", "bob", "+254 712 345", "bob@x.co", None, 1, LANDED),       # phone too short after cleaning
    ("2", "cat", "254712000001", "cat-at-x", "UG", 1, LANDED),        # invalid email
    ("4", "ANN LEE", "254712000002", "ann2@x.co", "KE", 1, LANDED),   # repeats id 3's name
    ("X9", "dan", "254712000003", "dan@x.co", "KE", 1, LANDED),       # id does not parse
    ("5", "eve", "254712000004", "eve@x.co", "", 1, LANDED),
    ("5", "eve", "254712000004", "eve@x.co", "", 1, LANDED),          # exact repeat: a second EVE row
    ("6", "fay", "254712000005", "fay@x.co", "TZ", 1, LANDED),
]
PRODUCTS = [
    ("10", "Widget", "Hardware", "2.50", 1, LANDED),
    ("11", "Pill", None, "1,00", 1, LANDED),                          # price does not parse
    ("12", "Gadget", " ", "-1.00", 1, LANDED),                         # negative price, no category
    ("13", "Soap", None, "0.999", 1, LANDED),                          # no category: a warning only
]
SALES = [
    ("100", "3", "10", "2025-05-30", "2", "2.50", 1, LANDED),
    ("100", "3", "13", "2025-05-30", "3", "1.00", 1, LANDED),
    ("101", "2", "10", "2025-05-30", "1", "2.50", 1, LANDED),         # customer never loaded
    ("102", "6", "10", "2031-01-01", "1", "2.50", 1, LANDED),         # future and outside the calendar
    ("103", "6", "10", "2025-05-31", "0", "2.50", 1, LANDED),         # zero quantity
    ("104", "6", "99", "2025-05-31", "1", "n/a", 1, LANDED),          # unknown product, bad price
    ("105", "5", "10", "2025-05-31", "1", "2.50", 1, LANDED),         # customer blocked by its repeat
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    seed = str(tmp_path_factory.mktemp("loads-seed"))
    for name, rows, schema in [("landing_customers", CUSTOMERS, S.LANDING_CUSTOMERS),
                               ("landing_products", PRODUCTS, S.LANDING_PRODUCTS),
                               ("landing_sales", SALES, S.LANDING_SALES)]:
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(seed, f"{name}.parquet"))
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("loads-wh")), seed=seed)
    first = [load_customers(wh, PARAMS), load_products(wh, PARAMS), load_sales(wh, PARAMS)]
    second = [load_customers(wh, PARAMS), load_products(wh, PARAMS), load_sales(wh, PARAMS)]
    return wh, first, second


def test_customers_load_clean_ids_with_keys_in_id_order(loaded):
    wh, _, _ = loaded
    rows = sorted(wh.table("dim_customer", S.DIM_CUSTOMER).collect(), key=lambda r: r.customer_key)
    # Id 5 is blocked: its repeated row is a second row under the same name.
    assert [(r.customer_key, r.source_customer_id, r.customer_name, r.phone, r.email, r.country)
            for r in rows] == [
        (1, 3, "ANN LEE", "254712345678", "ann@x.co", "KE"),
        (2, 6, "FAY", "254712000005", "fay@x.co", "TZ"),
    ]


def test_products_load_valid_prices_and_default_category(loaded):
    wh, _, _ = loaded
    rows = sorted(wh.table("dim_product", S.DIM_PRODUCT).collect(), key=lambda r: r.product_key)
    assert [(r.product_key, r.source_product_id, r.category, r.standard_price) for r in rows] == [
        (1, 10, "Hardware", Decimal("2.50")), (2, 13, "Unassigned", Decimal("1.00"))]


def test_sales_load_clean_lines_with_amounts(loaded):
    wh, _, _ = loaded
    rows = sorted(wh.table("fact_sales", S.FACT_SALES).collect(), key=lambda r: r.sales_key)
    assert [(r.sales_key, r.order_id, r.customer_key, r.product_key, r.date_key, r.quantity,
             r.revenue, r.cost, r.profit) for r in rows] == [
        (1, 100, 1, 1, 20250530, 2, Decimal("5.00"), Decimal("3.00"), Decimal("2.00")),
        (2, 100, 1, 2, 20250530, 3, Decimal("3.00"), Decimal("1.80"), Decimal("1.20")),
    ]


def test_second_run_appends_nothing_but_logs_again(loaded):
    wh, first, second = loaded
    assert [r.rows_added for r in first] == [2, 2, 2]
    assert [r.rows_added for r in second] == [0, 0, 0]
    assert [r.hits_logged for r in first] == [r.hits_logged for r in second]


def test_audit_rows_of_the_first_run(loaded):
    wh, first, _ = loaded
    issues = wh.table("quality_issues", S.QUALITY_ISSUES)
    run_ids = [r.run_id for r in first]
    got = sorted((r.table_name, r.record_id, r.rule_violated, r.bad_value) for r in
                 issues.where(F.col("run_id").isin(run_ids)).collect())
    assert got == sorted([
        (S.STG_CUSTOMERS, "1", S.RULE_PHONE, "254 712 345"),
        (S.STG_CUSTOMERS, "2", S.RULE_EMAIL, "cat-at-x"),
        (S.STG_CUSTOMERS, "4", S.RULE_DUPLICATE_NAME, "ANN LEE"),
        (S.STG_CUSTOMERS, "5", S.RULE_DUPLICATE_NAME, "EVE"),
        (S.STG_PRODUCTS, "11", S.RULE_MISSING_CATEGORY, None),
        (S.STG_PRODUCTS, "11", S.RULE_INVALID_PRICE, "1,00"),
        (S.STG_PRODUCTS, "12", S.RULE_MISSING_CATEGORY, None),
        (S.STG_PRODUCTS, "12", S.RULE_INVALID_PRICE, "-1.00"),
        (S.STG_PRODUCTS, "13", S.RULE_MISSING_CATEGORY, None),
        (S.STG_SALES, "101", S.RULE_ORPHAN_CUSTOMER, "2"),
        (S.STG_SALES, "102", S.RULE_FUTURE_DATE, "2031-01-01"),
        (S.STG_SALES, "102", S.RULE_DATE_NOT_IN_CALENDAR, "2031-01-01"),
        (S.STG_SALES, "103", S.RULE_INVALID_QUANTITY, "0"),
        (S.STG_SALES, "104", S.RULE_UNKNOWN_PRODUCT, "99"),
        (S.STG_SALES, "104", S.RULE_INVALID_PRICE, "n/a"),
        (S.STG_SALES, "105", S.RULE_ORPHAN_CUSTOMER, "5"),
    ])


def test_run_events(loaded):
    wh, first, second = loaded
    events = wh.table("run_events", S.RUN_EVENTS)
    ends = {r.run_id: (r.procedure_name, r.rows_processed, r.rows_rejected)
            for r in events.where(F.col("status") == S.STATUS_SUCCESS).collect()}
    c1, p1, s1 = (r.run_id for r in first)
    # Customers: rejected counts distinct ids logged over all runs (1, 2, 4, 5).
    assert ends[c1] == (S.PROC_CUSTOMERS, 8, 4)
    assert ends[p1] == (S.PROC_PRODUCTS, 4, 2)
    assert ends[s1] == (S.PROC_SALES, 7, 5)
    assert events.where(F.col("status") == S.STATUS_RUNNING).count() == 6


def test_failed_load_logs_failure_and_error(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(FileNotFoundError):
        load_sales(wh, PARAMS)
    statuses = [r.status for r in wh.table("run_events", S.RUN_EVENTS).orderBy("event_id").collect()]
    assert statuses == [S.STATUS_RUNNING, S.STATUS_FAILED]
    [error] = wh.table("error_log", S.ERROR_LOG).collect()
    assert (error.error_type, error.table_name, error.record_id) == ("SQL_EXCEPTION", S.STG_SALES, None)


@pytest.mark.parametrize("record_id", [None, "12x"])
def test_a_null_record_id_blocks_every_customer_only_when_asked(spark, tmp_path, record_id):
    seed = str(tmp_path / "seed")
    spark.createDataFrame(CUSTOMERS, S.LANDING_CUSTOMERS).write.parquet(f"{seed}/landing_customers.parquet")
    # A made-up earlier audit row whose record id did not parse.
    spark.createDataFrame([(1, 1, S.STG_CUSTOMERS, record_id, S.RULE_EMAIL, None, LANDED)], S.QUALITY_ISSUES) \
        .write.parquet(f"{seed}/quality_issues.parquet")
    as_written = load_customers(Warehouse(spark, str(tmp_path / "a"), seed=seed), PARAMS)
    literal = load_customers(Warehouse(spark, str(tmp_path / "b"), seed=seed),
                             LoadParams(as_of=PARAMS.as_of, null_blocks_all=True))
    assert as_written.rows_added == 2
    assert literal.rows_added == 0
