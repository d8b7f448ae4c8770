"""Customer value, tiers and rankings on made-up sales, with the tier limits and ties worked out by hand."""

from decimal import Decimal

from quayside import schemas as S
from quayside.operators import reports

# Customer, order, revenue and profit; customer 99 has no dimension row and customer 7 no sales.
SALES = [(1, 1, "10000.01", "5.00"), (2, 2, "9999.00", None), (2, 2, "1.00", None), (3, 3, "2500.00", "-1.00"), (3, 4, "0.00", None),
         (4, 5, "2499.99", "0.00"), (5, 6, "2499.99", "1.00"), (6, 7, "0.00", "0.00"), (99, 8, "50000.00", "1.00")]
COUNTRIES = {1: "KE", 2: "KE", 3: "KE", 4: "UG", 5: "UG", 6: "", 7: "TZ"}


def performance(spark):
    facts = [(i, order, c, 1, 20240101, 1, Decimal(revenue), None, profit and Decimal(profit))
             for i, (c, order, revenue, profit) in enumerate(SALES)]
    dim = [(c, c, f"C{c}", None, "", country, True) for c, country in COUNTRIES.items()]
    return reports.customer_performance(spark.createDataFrame(facts, S.FACT_SALES), spark.createDataFrame(dim, S.DIM_CUSTOMER))


def test_customer_value_and_tiers(spark):
    got = {r.customer_key: (r.total_orders, r.lifetime_value, r.total_profit, r.customer_segment) for r in performance(spark).collect()}
    assert got == {
        1: (1, Decimal("10000.01"), Decimal("5.00"), S.TIER_1), 2: (1, Decimal("10000.00"), None, S.TIER_2),
        3: (2, Decimal("2500.00"), Decimal("-1.00"), S.TIER_2), 4: (1, Decimal("2499.99"), Decimal("0.00"), S.TIER_3),
        5: (1, Decimal("2499.99"), Decimal("1.00"), S.TIER_3), 6: (1, Decimal("0.00"), Decimal("0.00"), S.TIER_3)}


def test_tier_mix_shares_a_country_s_revenue(spark):
    got = {(r.country, r.customer_segment): (r.customers, r.revenue, r.share_of_country_revenue)
           for r in reports.customer_tier_mix_by_country(performance(spark)).collect()}
    assert {k: v[:2] for k, v in got.items()} == {
        ("KE", S.TIER_1): (1, Decimal("10000.01")), ("KE", S.TIER_2): (2, Decimal("12500.00")),
        ("UG", S.TIER_3): (2, Decimal("4999.98")), ("", S.TIER_3): (1, Decimal("0.00"))}
    assert got["", S.TIER_3][2] is None and got["UG", S.TIER_3][2] == 1
    assert abs(got["KE", S.TIER_2][2] - 12500 / 22500.01) < 1e-9


def test_ties_in_the_ranking_go_to_the_lower_key(spark):
    got = sorted((r.country, r.rank, r.customer_key) for r in reports.top_customers_by_country(performance(spark)).collect())
    assert got == [("", 1, 6), ("KE", 1, 1), ("KE", 2, 2), ("KE", 3, 3), ("UG", 1, 4), ("UG", 2, 5)]


def test_order_summary_counts_distinct_keys_without_a_table_of_pairs(spark):
    rows = [(1, 7, 5, 20240102, 2, Decimal("4.00")), (1, 7, 5, 20240101, 1, Decimal("2.00")), (1, 8, 6, 20240103, 1, None),
            (1, None, 5, None, None, None), (2, None, None, None, None, None), (None, 7, 5, 20240101, 3, Decimal("1.50"))]
    facts = spark.createDataFrame(
        rows, "order_id int, product_key int, customer_key int, date_key int, quantity int, revenue decimal(18,2)")
    found = reports.order_summary(facts, lines_per_task=2)
    assert {tuple(r) for r in found.collect()} == {
        (1, 4, 2, 4, Decimal("6.00"), 2, 20240101, 20240103),
        (2, 1, 0, None, None, 0, None, None),
        (None, 1, 1, 3, Decimal("1.50"), 1, 20240101, 20240101)}
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
