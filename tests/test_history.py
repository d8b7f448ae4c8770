"""Customer versions, list prices in force, blocked loads and the flat sales table, on made-up rows."""

import datetime as dt
from decimal import Decimal

from quayside import schemas as S
from quayside.operators.audit import silently_blocked_loads
from quayside.operators.history import customer_history, off_price_sales
from quayside.operators.mart import sales_mart
from quayside.plans.star import publish_sales_mart


def day(n, hour=8):
    return dt.datetime(2025, 6, n, hour)


def test_customer_versions_open_when_a_value_changes_or_returns(spark):
    ok = ("254712345678", "ann@x.co", "KE")
    rows = [
        (1, "ANN", *ok, day(1)), (1, "ANN", *ok, day(1)), (1, "ANN", *ok, day(2)),
        (1, "ANNA", *ok, day(3)), (1, "ANN", *ok, day(4)),
        (2, None, None, "b@x.co", "UG", day(1)), (2, None, None, "b@x.co", "UG", day(2)),
        (2, "BOB", None, "b@x.co", "UG", day(2)),             # landed together: the last by value counts
        (3, "CAT", "123", "c@x.co", "KE", day(1)),            # phone too short
        (3, "CAT", None, "no-email", "KE", day(1)),
        (3, "C" * 151, None, "c@x.co", "KE", day(1)),
        (None, "DAN", *ok, day(1)),
    ]
    staged = spark.createDataFrame(rows, "customer_id int, clean_name string, clean_phone string, clean_email string, "
                                         "country string, landed_at timestamp_ntz")
    got = [(r.customer_id, r.version, r.clean_name, r.valid_from, r.valid_to, r.is_active)
           for r in customer_history(staged).orderBy("customer_id", "version").collect()]
    assert got == [
        (1, 1, "ANN", day(1), day(3), False), (1, 2, "ANNA", day(3), day(4), False), (1, 3, "ANN", day(4), None, True),
        (2, 1, None, day(1), day(2), False), (2, 2, "BOB", day(2), None, True)]


def test_lines_meet_the_list_price_of_their_sale_date(spark):
    sales = spark.createDataFrame([
        (7, dt.date(2025, 6, 1), 1, Decimal("9.00")),      # before any delivery
        (7, dt.date(2025, 6, 2), 2, Decimal("9.00")),      # listed at 10, which landed that day
        (7, dt.date(2025, 6, 2), 2, Decimal("9.00")),
        (7, dt.date(2025, 6, 5), 3, Decimal("12.50")),     # listed at 12, the higher of two
        (7, dt.date(2025, 6, 5), 1, Decimal("12.00")),
        (7, dt.date(2025, 6, 5), 0, Decimal("1.00")), (7, None, 1, Decimal("1.00")), (None, dt.date(2025, 6, 5), 1, None),
        (8, dt.date(2025, 6, 5), 1, Decimal("0.00"))], "product_id int, sale_date date, quantity int, unit_price decimal(18,2)")
    products = spark.createDataFrame([
        (7, Decimal("10.00"), day(2, 23)), (7, Decimal("11.00"), day(2, 1)), (7, Decimal("12.00"), day(4)),
        (7, Decimal("3.00"), day(4)), (7, None, day(5)), (7, Decimal("-1.00"), day(5)), (7, Decimal("99.00"), day(6))],
        "product_id int, standard_price decimal(18,2), landed_at timestamp_ntz")
    got = sorted(tuple(r) for r in off_price_sales(sales, products).collect())
    assert got == [(7, 5, 1, 2, 1, Decimal("-2.50")), (8, 1, 1, 0, 0, Decimal("0.00"))]


def test_loads_count_the_blocking_issues_before_their_end(spark):
    issues = spark.createDataFrame([
        (1, 1, S.STG_CUSTOMERS, None, "r", None, day(2, 9)), (2, 1, S.STG_CUSTOMERS, "X1", "r", None, day(3, 9)),
        (3, 1, S.STG_CUSTOMERS, "12", "r", None, day(1)), (4, 1, S.STG_SALES, None, "r", None, day(1))], S.QUALITY_ISSUES)
    events = []
    for run, name, status, end in [(1, S.PROC_CUSTOMERS, "SUCCESS", day(2, 8)), (2, S.PROC_CUSTOMERS, "SUCCESS", day(2, 9)),
                                   (3, S.PROC_CUSTOMERS, "SUCCESS", day(3, 10)), (4, S.PROC_CUSTOMERS, "FAILED", day(4)),
                                   (5, S.PROC_SALES, "SUCCESS", day(4)), (6, S.PROC_CUSTOMERS, "SUCCESS", day(5))]:
        events += [(2 * run, run, name, "RUNNING", day(1), None, None), (2 * run + 1, run, name, status, end, 5, 0)]
    runs = silently_blocked_loads(issues, spark.createDataFrame(events + events[-1:], S.RUN_EVENTS))
    assert sorted(tuple(r) for r in runs.collect()) == [(2, day(2, 9), 1, 5), (3, day(3, 10), 2, 5), (6, day(5), 2, 5)]


def test_sales_mart_keeps_every_fact(spark, tmp_path):
    amounts = (2, Decimal("5.00"), None, None)
    facts = spark.createDataFrame([(1, 10, 1, 1, 20250315, *amounts), (2, 10, 9, 9, 20250230, *amounts),
                                   (3, 11, 1, 9, 20311231, *amounts)], S.FACT_SALES)
    customers = spark.createDataFrame([(1, 5, "ANN", None, None, "KE", True)], S.DIM_CUSTOMER)
    products = spark.createDataFrame([(1, 7, "Soap", "Care", Decimal("2.50"))], S.DIM_PRODUCT)
    none = (None,) * 5
    expected = [(1, 10, dt.date(2025, 3, 15), 2025, 1, 3, "March", "ANN", "KE", "Soap", "Care", *amounts),
                (2, 10, *none, None, None, None, None, *amounts), (3, 11, *none, "ANN", "KE", None, None, *amounts)]
    mart = sales_mart(facts, customers, products)
    assert sorted(map(tuple, mart.collect()), key=lambda r: r[0]) == expected
    for name, df in [("fact_sales", facts), ("dim_customer", customers), ("dim_product", products)]:
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    written = publish_sales_mart(spark, str(tmp_path))
    assert sorted(map(tuple, written.collect()), key=lambda r: r[0]) == expected
    assert written.schema == mart.schema
