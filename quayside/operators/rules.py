"""Declarative quality rules and the evaluator that turns them into audit rows.

A :class:`Rule` is a label, a predicate ``Column`` that is true when a row
breaks it, the value to report and a severity. :func:`evaluate_rules` checks
every rule in one projection over the input, emitting one hit per row and rule
broken, so the input is scanned once however many rules there are.

The duplicate-name rule needs each name group's first row. Rather than a
window over the (possibly huge) group of one hot name, it counts rows per
(name, id) with partial aggregation, finds each name's first id with a second
aggregation, and expands the counts back into hits in parallel.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.functions.dates import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START
from quayside.functions.text import int_text, text_length
from quayside.operators.expand import expand_by_count

REJECT = "reject"
WARN = "warn"

HIT_COLUMNS = ["table_name", "record_id", "rule_violated", "bad_value"]


@dataclass(frozen=True)
class Rule:
    label: str
    broken: Column
    bad_value: Column
    severity: str = REJECT


def evaluate_rules(df: DataFrame, rules: list[Rule], table_name: str, record_id: Column,
                   keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per input row and rule broken: table, record id, rule, bad value, severity.

    ``keep`` names input columns copied onto each hit.
    """
    hit = F.array_compact(F.array(*[
        F.when(r.broken, F.struct(F.lit(r.label).alias("rule_violated"),
                                  r.bad_value.cast("string").alias("bad_value"),
                                  F.lit(r.severity).alias("severity")))
        for r in rules]))
    return (df.select(F.lit(table_name).alias("table_name"), record_id.alias("record_id"),
                      *keep, F.inline(hit))
              .select("table_name", "record_id", "rule_violated", "bad_value", "severity", *keep))


# ---- customers ---------------------------------------------------------

def email_is_invalid(email: Column) -> Column:
    """NULL, or no '@' followed later by a '.' ('@.' passes, 'a.b@c' fails)."""
    return email.isNull() | ~email.rlike(r"(?s)@.*[.]")


def phone_has_bad_length(phone: Column, length: int = 12) -> Column:
    """A non-NULL phone whose length, ignoring trailing spaces, is not ``length``."""
    return phone.isNotNull() & (text_length(phone) != length)


def customer_row_rules() -> list[Rule]:
    return [
        Rule(S.RULE_EMAIL, email_is_invalid(F.col("clean_email")), F.col("clean_email")),
        Rule(S.RULE_PHONE, phone_has_bad_length(F.col("clean_phone")), F.col("clean_phone")),
    ]


def duplicate_name_hits(staged: DataFrame, within: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """'Duplicate Customer Name Identity' hits: every row after each name's first.

    Rows group by ``clean_name`` (NULL names form one group) inside the
    ``within`` columns, ordered by ``customer_id`` ascending with NULL first.
    Returns ``within`` columns plus ``customer_id``, ``clean_name`` and the
    hit columns, one row per hit.
    """
    group = [*within, "clean_name"]
    pairs = staged.groupBy(*group, "customer_id").agg(F.count(F.lit(1)).alias("rows"))
    firsts = pairs.groupBy(*group).agg(
        (F.count_if(F.col("customer_id").isNull()) > 0).alias("first_is_null"),
        F.min("customer_id").alias("first_id"))
    joined = _null_safe_join(pairs, firsts, group)
    is_first = F.when(F.col("first_is_null"), F.col("customer_id").isNull()) \
        .otherwise(F.col("customer_id") == F.col("first_id"))
    counted = joined.select(
        *group, "customer_id",
        (F.col("rows") - F.when(is_first, 1).otherwise(0)).alias("hits"))
    return expand_by_count(counted, "hits").select(
        *within, "customer_id", "clean_name",
        F.lit(S.STG_CUSTOMERS).alias("table_name"),
        int_text("customer_id").alias("record_id"),
        F.lit(S.RULE_DUPLICATE_NAME).alias("rule_violated"),
        F.col("clean_name").alias("bad_value"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def customer_rule_hits(staged: DataFrame, within: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Hits of the email, phone and duplicate-name rules on staged customers.

    Returns ``within`` columns, ``customer_id`` and the hit columns.
    """
    row_hits = evaluate_rules(staged, customer_row_rules(), S.STG_CUSTOMERS,
                              int_text("customer_id"), keep=[*within, "customer_id"])
    cols = [*within, "customer_id", *HIT_COLUMNS]
    return row_hits.select(*cols).unionByName(duplicate_name_hits(staged, within).select(*cols))


# ---- widths ------------------------------------------------------------

def overlong_values(staged: DataFrame, widths: dict[str, int], table_name: str,
                    id_col: str, keep: list[str] | tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """One row per staged row and column longer than its width (NULL never hits)."""
    hit = F.array_compact(F.array(*[
        F.when(F.length(c) > w, F.struct(F.lit(c).alias("column_name"),
                                         F.length(c).alias("value_length"),
                                         F.col(c).alias("value")))
        for c, w in widths.items()]))
    return staged.select(F.lit(table_name).alias("table_name"),
                         int_text(id_col).alias("record_id"), F.col(id_col), *keep,
                         F.inline(hit))


def overlong_hits(staged: DataFrame, widths: dict[str, int], table_name: str, id_col: str,
                  within: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """'Value Too Long' hits: the staged value, uncut, as the bad value."""
    return overlong_values(staged, widths, table_name, id_col, keep=list(within)).select(
        *within, id_col, "table_name", "record_id",
        F.lit(S.RULE_TOO_LONG).alias("rule_violated"), F.col("value").alias("bad_value"))


def customer_load_hits(staged: DataFrame, within: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """All hits the customer load logs: the customer rules plus overlong values."""
    cols = [*within, "customer_id", *HIT_COLUMNS]
    return customer_rule_hits(staged, within).select(*cols).unionByName(
        overlong_hits(staged, S.CUSTOMER_WIDTHS, S.STG_CUSTOMERS, "customer_id", within).select(*cols))


# ---- products ----------------------------------------------------------

def product_rules() -> list[Rule]:
    """Rules over staged products carrying ``raw_price_text`` (the trimmed raw price)."""
    price = F.col("standard_price")
    rules = [
        Rule(S.RULE_MISSING_CATEGORY, F.col("category_missing"), F.lit(None).cast("string"), WARN),
        Rule(S.RULE_INVALID_PRICE, price.isNull() | (price < 0), F.col("raw_price_text")),
    ]
    for c, w in S.PRODUCT_WIDTHS.items():
        rules.append(Rule(S.RULE_TOO_LONG, F.length(c) > w, F.col(c)))
    return rules


def product_rule_hits(checked: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Product hits with severity; ``checked`` is staged products plus ``raw_price_text``."""
    return evaluate_rules(checked, product_rules(), S.STG_PRODUCTS,
                          int_text("product_id"), keep=list(keep))


# ---- sales -------------------------------------------------------------

@dataclass(frozen=True)
class SalesCheck:
    """Parameters of the order-line checks."""
    as_of: dt.date = dt.date(2026, 1, 1)
    calendar_start: dt.date = DEFAULT_CALENDAR_START
    calendar_end: dt.date = DEFAULT_CALENDAR_END


def sales_rules(check: SalesCheck) -> list[Rule]:
    """Rules over staged sales carrying the trimmed raw texts and the two lookup flags.

    ``has_customer`` / ``has_product`` are true when the id matches a
    dimension row.
    """
    q, d, p = F.col("quantity"), F.col("sale_date"), F.col("unit_price")
    in_calendar = d.between(F.lit(check.calendar_start), F.lit(check.calendar_end))
    return [
        Rule(S.RULE_INVALID_QUANTITY, q.isNull() | (q <= 0), F.col("raw_quantity_text")),
        Rule(S.RULE_FUTURE_DATE, d > F.lit(check.as_of), F.col("raw_sale_date_text")),
        Rule(S.RULE_ORPHAN_CUSTOMER, ~F.coalesce(F.col("has_customer"), F.lit(False)),
             F.col("raw_customer_id_text")),
        Rule(S.RULE_UNKNOWN_PRODUCT, ~F.coalesce(F.col("has_product"), F.lit(False)),
             F.col("raw_product_id_text")),
        Rule(S.RULE_DATE_NOT_IN_CALENDAR, d.isNull() | ~in_calendar, F.col("raw_sale_date_text")),
        Rule(S.RULE_INVALID_PRICE, p.isNull() | (p < 0), F.col("raw_price_text")),
    ]
