"""Measures, tiers, the calendar and the run log on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.operators import audit, measures, reports, slicing
from quayside.operators.calendar import build_calendar

FACT = "sales_key bigint, order_id int, customer_key bigint, product_key bigint, date_key int, " \
       "quantity int, revenue decimal(18,2), cost decimal(18,2), profit decimal(18,2)"


def fact_rows(spark, rows):
    """rows: (customer_key, date_key, revenue)."""
    return spark.createDataFrame(
        [(i + 1, i + 1, c, 1, d, 1, Decimal(r), None, None) for i, (c, d, r) in enumerate(rows)], FACT)


def test_tiers(spark):
    values = ["10000.01", "10000.00", "2500.00", "2499.99", None, "-5.00"]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "v decimal(18,2)")
    got = [r.t for r in df.select(reports.customer_tier(F.col("v")).alias("t")).collect()]
    assert got == [S.TIER_1, S.TIER_2, S.TIER_2, S.TIER_3, S.TIER_3, S.TIER_3]


def test_calendar_bounds(spark):
    cal = build_calendar(spark, dt.date(2020, 1, 1), dt.date(2030, 12, 31))
    assert cal.count() == 4018
    first = cal.orderBy("date_key").first()
    assert (first.date_key, first.calendar_quarter, first.month_name) == (20200101, 1, "January")
    assert build_calendar(spark, dt.date(2021, 1, 2), dt.date(2021, 1, 1)).count() == 0


def test_month_over_month_fills_missing_months(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2023, 12, 1), 4), (dt.date(2024, 1, 1), 10), (dt.date(2024, 3, 1), 5)],
        "month_start date, issues bigint")
    got = measures.month_over_month(monthly, "issues", [], dt.date(2024, 1, 15), dt.date(2024, 4, 2),
                                    F.lit(0).cast("long"))
    rows = [(r.month_start, r.issues, r.prev_issues, r.mom_variance) for r in got.orderBy("month_start").collect()]
    assert rows == [(dt.date(2024, 1, 1), 10, 4, 1.5), (dt.date(2024, 2, 1), 0, 10, -1.0),
                    (dt.date(2024, 3, 1), 5, 0, 0.0), (dt.date(2024, 4, 1), 0, 5, -1.0)]


def test_rolling_revenue_matches_brute_force(spark):
    rows = [(1, 20240101, "10.00"), (2, 20240115, "5.00"), (1, 20240131, "1.00"), (3, 20240201, "2.50"),
            (1, 20240230, "99.00"), (2, 20231231, "7.00"), (2, 20240310, "3.00")]
    fact = fact_rows(spark, rows)
    start, end = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
    got = {r.full_date: r.rolling_revenue for r in measures.rolling_revenue(fact, 30, start, end).collect()}
    real = []
    for _, k, r in rows:
        try:
            real.append((dt.date(k // 10000, k // 100 % 100, k % 100), Decimal(r)))
        except ValueError:
            pass
    day, want = start, {}
    while day <= end:
        inside = [r for d, r in real if day - dt.timedelta(days=29) <= d <= day]
        want[day] = sum(inside) if inside else None
        day += dt.timedelta(days=1)
    assert got == want


def test_cohorts_and_customer_base(spark):
    fact = fact_rows(spark, [(1, 20240105, "10.00"), (1, 20240210, "5.00"), (2, 20240220, "1.00"),
                             (2, 20240301, "2.00"), (3, 20240301, "4.00")])
    cells = {(r.cohort_month, r.activity_month): (r.customers, r.revenue, r.cumulative_revenue)
             for r in measures.cohort_ltv(fact).collect()}
    jan, feb, mar = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    assert cells == {(jan, jan): (1, Decimal("10.00"), Decimal("10.00")),
                     (jan, feb): (1, Decimal("5.00"), Decimal("15.00")),
                     (feb, feb): (1, Decimal("1.00"), Decimal("1.00")),
                     (feb, mar): (1, Decimal("2.00"), Decimal("3.00")),
                     (mar, mar): (1, Decimal("4.00"), Decimal("4.00"))}
    base = [(r.month_end, r.customers, r.new_customers) for r in
            measures.customer_base_by_month(fact, dt.date(2023, 12, 1), dt.date(2024, 4, 30))
            .orderBy("month_end").collect()]
    assert base == [(dt.date(2023, 12, 31), 0, 0), (dt.date(2024, 1, 31), 1, 1), (dt.date(2024, 2, 29), 2, 1),
                    (dt.date(2024, 3, 31), 3, 1), (dt.date(2024, 4, 30), 3, 0)]


def test_health_index(spark):
    fact = fact_rows(spark, [(1, 20240105, "1.00")] * 3)
    issues = spark.createDataFrame([(1, 1, "t", None, "r", None, dt.datetime(2024, 1, 1))], S.QUALITY_ISSUES)
    row = measures.data_health_index(fact, issues).first()
    assert (row.fact_rows, row.violations, row.health_index) == (3, 1, 0.75)
    empty = measures.data_health_index(fact.limit(0), issues.limit(0)).first()
    assert (empty.fact_rows, empty.violations, empty.health_index) == (0, 0, 0.0)


def test_run_log_takes_latest_event_and_ignores_copies(spark):
    t = dt.datetime(2024, 5, 1, 10, 0, 0, 900000)
    events = spark.createDataFrame([
        (1, 10, S.PROC_CUSTOMERS, S.STATUS_RUNNING, t, None, None),
        (2, 10, S.PROC_CUSTOMERS, S.STATUS_SUCCESS, t + dt.timedelta(seconds=2, microseconds=200000), 50, 3),
        (2, 10, S.PROC_CUSTOMERS, S.STATUS_SUCCESS, t + dt.timedelta(seconds=2, microseconds=200000), 50, 3),
        (3, 11, S.PROC_SALES, S.STATUS_RUNNING, t, None, None),
        (4, 11, S.PROC_SALES, S.STATUS_FAILED, t + dt.timedelta(minutes=1), None, None),
        (5, 12, S.PROC_SALES, S.STATUS_RUNNING, t, None, None),
    ], S.RUN_EVENTS)
    log = {r.run_id: (r.status, r.rows_processed, r.rows_rejected, r.duration_seconds)
           for r in audit.run_log(events).collect()}
    assert log == {10: (S.STATUS_SUCCESS, 50, 3, 3), 11: (S.STATUS_FAILED, None, None, 60),
                   12: (S.STATUS_RUNNING, None, None, None)}
    open_runs = audit.interrupted_runs(events, dt.datetime(2024, 5, 2, 10, 0)).collect()
    assert [(r.run_id, r.hours_open, r.later_success) for r in open_runs] == [(12, 23, False)]


def _star(spark):
    fact = spark.createDataFrame(
        [(1, 1, 10, 100, 20240105, 1, Decimal("10.00"), None, None),
         (2, 1, 10, 200, 20240210, 1, Decimal("5.00"), None, None),
         (3, 2, 20, 100, 20250301, 1, Decimal("2.00"), None, None),
         (4, 3, 99, 200, 20250302, 1, Decimal("4.00"), None, None),
         (5, 4, 20, 999, 20250303, 1, Decimal("8.00"), None, None)], FACT)
    customers = spark.createDataFrame([(10, "KE"), (20, "UG")], "customer_key bigint, country string")
    products = spark.createDataFrame([(100, "Hardware"), (200, "Pharma")], "product_key bigint, category string")
    dims = {"customer": slicing.Dimension(customers, "customer_key"),
            "product": slicing.Dimension(products, "product_key")}
    return fact, dims


def test_slice_star_filters_and_attaches(spark):
    fact, dims = _star(spark)
    kept = slicing.slice_star(fact, dims, filters={"product": F.col("category") == "Hardware"})
    assert sorted(r.sales_key for r in kept.collect()) == [1, 3]
    assert kept.columns == fact.columns
    sliced = slicing.slice_star(fact, dims, by={"customer": ["country"]},
                                filters={"product": F.col("category") == "Pharma"})
    assert sorted((r.sales_key, r.country) for r in sliced.collect()) == [(2, "KE")]
    # No filter and no column from a dimension: the fact is untouched (orphans kept).
    assert slicing.slice_star(fact, dims).count() == 5


def test_total_revenue_by_a_dimension(spark):
    fact, dims = _star(spark)
    sliced = slicing.slice_star(fact, dims, by={"product": ["category"]})
    got = {(r.category, r.calendar_year): r.total_revenue
           for r in measures.total_revenue(sliced, by=["category"]).collect()}
    assert got == {("Hardware", 2024): Decimal("10.00"), ("Hardware", 2025): Decimal("2.00"),
                   ("Hardware", None): Decimal("12.00"), ("Pharma", 2024): Decimal("5.00"),
                   ("Pharma", 2025): Decimal("4.00"), ("Pharma", None): Decimal("9.00")}
    overall = {r.calendar_year: r.total_revenue for r in measures.total_revenue(fact).collect()}
    assert overall == {2024: Decimal("15.00"), 2025: Decimal("14.00"), None: Decimal("29.00")}


def test_rolling_and_month_over_month_by_group(spark):
    fact, dims = _star(spark)
    sliced = slicing.slice_star(fact, dims, by={"customer": ["country"]})
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 3)
    got = {(r.country, r.full_date.day): r.rolling_revenue
           for r in measures.rolling_revenue(sliced, 2, start, end, by=["country"]).collect()}
    assert got == {("KE", 1): None, ("KE", 2): None, ("KE", 3): None,
                   ("UG", 1): Decimal("2.00"), ("UG", 2): Decimal("2.00"), ("UG", 3): Decimal("8.00")}
    mom = {(r.country, r.month_start.month): (r.revenue, r.mom_variance) for r in
           measures.monthly_revenue_mom(sliced, dt.date(2024, 1, 1), dt.date(2024, 3, 1), by=["country"]).collect()}
    assert mom[("KE", 2)] == (Decimal("5.00"), -0.5)
    assert mom[("UG", 3)] == (Decimal("0.00"), 0.0)


def test_slicing_leaves_cohorts_unchanged(spark):
    fact = spark.createDataFrame(
        [(1, 10, 20240105, 5), (1, 11, 20240210, 7), (2, 11, 20240201, 3),
         (1, 11, 20231131, 9), (2, 11, 20240230, 9)],  # no real dates
        "customer_key long, product_key long, date_key int, revenue int")
    lines = fact.where("product_key = 11").withColumn("category", F.lit("tools"))
    got = {tuple(map(str, r)) for r in measures.cohort_ltv(fact, lines, ["category"]).collect()}
    assert got == {("tools", "2024-01-01", "2024-02-01", "1", "7.00", "7.00"),
                   ("tools", "2024-02-01", "2024-02-01", "1", "3.00", "3.00")}


def test_totals_have_a_row_without_any_data(spark):
    facts = spark.createDataFrame([], S.FACT_SALES)
    issues = spark.createDataFrame([], S.QUALITY_ISSUES)
    assert [tuple(r) for r in measures.total_revenue(facts).collect()] == [(None, None)]
    assert [tuple(r) for r in audit.total_issues_by_rule(audit.quality_summary(issues)).collect()] == [(None, None, None)]
