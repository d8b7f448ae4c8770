"""Approximate aggregates against exact values computed by DuckDB.

Distinct counts must be within 5% of the exact count; a quantile must be an
actual value of its group whose rank is within 1% of the group size of the
target rank.
"""

import pytest

from compare import duck, tables_dir
from quayside.plans import quality, star

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_customers_by_month(spark, scale):
    con = duck(tables_dir(scale))
    exact = dict(con.execute("""
        SELECT make_date(date_key // 10000, date_key // 100 % 100, 1), count(DISTINCT customer_key)
        FROM fact_sales WHERE date_key // 100 % 100 BETWEEN 1 AND 12 GROUP BY 1""").fetchall())
    got = {r.month_start: r.approx_customers for r in
           star.approx_distinct_customers_by_month(spark, tables_dir(scale)).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


@pytest.mark.parametrize("scale", SCALES)
def test_flagged_records_by_rule_month(spark, scale):
    con = duck(tables_dir(scale))
    exact = {(t, r, m): (i, n) for t, r, m, i, n in con.execute("""
        SELECT table_name, rule_violated, CAST(date_trunc('month', detected_date) AS DATE),
               count(*), count(DISTINCT record_id)
        FROM quality_issues GROUP BY 1, 2, 3""").fetchall()}
    got = {(r.table_name, r.rule_violated, r.month_start): (r.issues, r.approx_records) for r in
           quality.approx_flagged_records_by_rule_month(spark, tables_dir(scale)).collect()}
    assert set(got) == set(exact)
    for key, (issues, records) in exact.items():
        assert got[key][0] == issues
        assert abs(got[key][1] - records) <= 0.05 * records, (key, got[key], records)


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_quantiles_by_category(spark, scale):
    con = duck(tables_dir(scale))
    values: dict[str, list] = {}
    for category, revenue in con.execute("""
            SELECT p.category, f.revenue FROM fact_sales f
            JOIN dim_product p ON p.product_key = f.product_key""").fetchall():
        values.setdefault(category, []).append(revenue)
    got = star.approx_revenue_quantiles_by_category(spark, tables_dir(scale)).collect()
    assert {r.category for r in got} == set(values)
    for row in got:
        revenues = sorted(values[row.category])
        n = len(revenues)
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for x in revenues if x < v)
            at_most = sum(1 for x in revenues if x <= v)
            assert at_most > below, (row.category, q, v)
            # Some rank held by v lies within 0.01 n of q n.
            target = q * n
            nearest = min(max(target, below + 1), at_most)
            assert abs(nearest - target) <= 0.01 * n + 1e-9, (row.category, q, v, below, at_most, n)
