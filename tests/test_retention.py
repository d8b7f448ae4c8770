"""Active customers, lifetimes, name typos, surges and dashboard totals on made-up rows."""

import datetime as dt
import statistics
from decimal import Decimal

import numpy as np
import pytest

from quayside import schemas as S
from quayside.operators import retention, surges, typos
from quayside.plans import upkeep
from quayside.sources.warehouse import Warehouse


def purchases(spark, rows):
    """Facts of ``(customer, date)`` pairs; a date may also be given as a key."""
    keys = [(c, d if isinstance(d, int) else int(f"{d:%Y%m%d}")) for c, d in rows]
    return spark.createDataFrame([(i, i, c, 1, d, 1, Decimal(1), None, None) for i, (c, d) in enumerate(keys)], S.FACT_SALES)


def test_active_customers_count_once_per_day(spark):
    start = dt.date(2024, 1, 1)
    rows = [(1, start), (1, start + dt.timedelta(10)), (1, start + dt.timedelta(10)), (2, start - dt.timedelta(20)), (3, 20240230), (4, start + dt.timedelta(44))]
    got = {r.full_date: r.active_customers for r in retention.active_customers(
        purchases(spark, rows), start=start, end=start + dt.timedelta(60)).collect()}
    for i in range(61):
        day = start + dt.timedelta(i)
        want = {c for c, d in rows if not isinstance(d, int) and day - dt.timedelta(29) <= d <= day}
        assert got[day] == len(want), i
    assert len(got) == 61


def test_lifetime_curve_of_a_worked_example(spark):
    end = dt.date(2025, 7, 5)
    days = dt.timedelta
    rows = [(1, end - days(100)), (2, end - days(60)), (2, end - days(50)),              # stopped after 0 and 10 days
            (3, end - days(5)), (3, end + days(1)), (4, end - days(10)), (4, end + days(40)),  # still active
            (5, end + days(2)), (1, 20250230), (1, 20270101)]                             # too new, no date, after the end
    got = retention.lifetime_curve(purchases(spark, rows), dt.date(2026, 1, 1)).collect()
    assert sorted((r.duration_days, r.at_risk, r.stopped, r.survival) for r in got) == [(0, 4, 1, 0.75), (10, 2, 1, 0.375)]


def one_typo(a, b):
    """True if ``b`` is ``a`` after one insertion, removal, replacement or swap."""
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_typo_pairs_equal_comparing_all_names(spark):
    rng = np.random.default_rng(5)
    names = {"", "A", "B", "AB", "BA", "JON MARLOW", "JOHN MARLOW", "JOHN K MARLOW", "ALICE", "ALCIE", "ALICE ", "ÉVE", "EVE", "🙂EVE", "AAB", "ABA", "x" * 200, "x" * 201}
    names |= {"".join(rng.choice(list("ABÉ"), rng.integers(1, 7))) for _ in range(150)}
    rows = [(i, i, name, None, "", "", True) for i, name in enumerate([*sorted(names), "EVE", None, None])]
    got = [tuple(r) for r in typos.customer_name_typos(spark.createDataFrame(rows, S.DIM_CUSTOMER)).collect()]
    want = [(a, b, 1 + (a == "EVE"), 1 + (b == "EVE")) for a in names for b in names if a < b and one_typo(a, b)]
    assert sorted(got) == sorted(want) and len(want) > 100


def issue_rows(spark, counts):
    """Audit rows from ``{(table, rule): issues per run}``."""
    rows = [(table, rule, run) for (table, rule), series in counts.items() for run, n in enumerate(series, 1) for _ in range(n)]
    return spark.createDataFrame([(i, run, t, str(i), r, None, dt.datetime(2025, 1, 1)) for i, (t, r, run) in enumerate(rows)], S.QUALITY_ISSUES)


def test_surges_raise_an_alarm_and_steady_series_do_not(spark):
    rng = np.random.default_rng(1)
    steady, risen = rng.poisson(20, 60).tolist(), [*rng.poisson(20, 30).tolist(), *rng.poisson(45, 30).tolist()]
    counts = {("a", "steady"): steady, ("a", "risen"): risen, ("b", "rare"): [1, 0, 1, 1, 0, 1, 0, 9, 9]}
    got = {}
    for r in surges.issue_surges(issue_rows(spark, counts)).orderBy("run_id").collect():
        got.setdefault((r.table_name, r.rule_violated), []).append(r)
    assert not any(r.alarm for r in got["a", "steady"])
    assert 31 <= next(r.run_id for r in got["a", "risen"] if r.alarm) <= 34
    # Run 2 and others without any issue of table b are no runs of that table.
    assert [r.issues for r in got["b", "rare"]] == [1, 1, 1, 1, 9, 9]
    for series in got.values():
        base, cusum = [], 0.0
        for r in series:
            expected = statistics.fmean(base) if len(base) >= 5 else None
            cusum = 0.0 if expected is None else max(0.0, cusum + (r.issues - expected) / max(1.0, statistics.stdev(base)) - 0.5)
            assert (r.expected, r.cusum, r.alarm) == (pytest.approx(expected), pytest.approx(cusum), cusum > 6)
            base = [] if r.alarm else [*base, r.issues]


def test_totals_from_successive_loads_equal_a_full_count(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert [tuple(r) for r in upkeep.refresh_dashboard_totals(wh).collect()] == [("all", None, Decimal("0.00"), 0, 0)]
    day = dt.date(2024, 11, 20)
    facts = purchases(spark, [(i % 700, day + dt.timedelta(i % 90)) for i in range(3000)] + [(9999, 20240230)])
    issues = issue_rows(spark, {("t", "r"): [3, 4]})
    for low, high in [(0, 1000), (1000, 1001), (1001, 4000)]:
        wh.append("fact_sales", facts.where(f"sales_key >= {low} and sales_key < {high}"))
        if low == 1000:
            wh.append("quality_issues", issues)
        upkeep.refresh_dashboard_totals(wh)
    got = {(r.grain, r.period_start): r for r in upkeep.refresh_dashboard_totals(wh).collect()}  # once more: nothing new
    every, rows = got["all", None], [(i % 700, day + dt.timedelta(i % 90)) for i in range(3000)]
    assert (every.total_revenue, every.total_issues) == (3001, 7) and every.approx_customers == pytest.approx(701, rel=0.05)
    for grain, start, end in [("month", dt.date(2024, 12, 1), dt.date(2025, 1, 1)), ("quarter", dt.date(2024, 10, 1), dt.date(2025, 1, 1)),
                              ("year", dt.date(2025, 1, 1), dt.date(2026, 1, 1))]:
        inside = [c for c, d in rows if start <= d < end]
        r = got[grain, start]
        assert r.total_revenue == len(inside) and r.approx_customers == pytest.approx(len(set(inside)), rel=0.05)
    assert got["month", dt.date(2025, 1, 1)].total_issues == 7 and ("month", dt.date(2024, 2, 1)) not in got
