"""Quality rules and the rule evaluator, checked against brute-force versions."""

from collections import Counter
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.operators import loads, rules
from quayside.operators.rules import Rule, evaluate_rules

STAGED = "customer_id int, clean_name string, clean_phone string, clean_email string, country string, batch_id int"


def test_email_rule(spark):
    values = ["a@b.co", "a@.", "a.b@c", "ab", "", None, "a＠b.co", "a@b@c.d", "x@y.z\n", "@."]
    df = spark.createDataFrame([(v,) for v in values], "e string")
    got = [r.bad for r in df.select(rules.email_is_invalid(F.col("e")).alias("bad")).collect()]
    assert got == [False, False, True, True, True, True, True, False, False, False]


def test_phone_length_rule(spark):
    values = ["254712345678", "254712345678  ", "25471234567", "2547123456789", "", None, "  254712345678"]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r.bad for r in df.select(rules.phone_has_bad_length(F.col("p")).alias("bad")).collect()]
    assert got == [False, False, True, True, True, False, True]


def test_evaluate_rules_emits_one_row_per_rule_broken(spark):
    df = spark.createDataFrame([(1, -1), (2, 5), (3, None)], "id int, q int")
    hits = evaluate_rules(df, [
        Rule("negative", F.col("q") < 0, F.col("q")),
        Rule("odd id", F.col("id") % 2 == 1, F.col("id"), rules.WARN),
        Rule("missing", F.col("q").isNull(), F.lit(None)),
    ], "t", F.col("id").cast("string"))
    got = Counter((r.record_id, r.rule_violated, r.bad_value, r.severity) for r in hits.collect())
    assert got == Counter({("1", "negative", "-1", "reject"): 1, ("1", "odd id", "1", "warn"): 1,
                           ("3", "odd id", "3", "warn"): 1, ("3", "missing", None, "reject"): 1})


def _staged_rows():
    rows = []
    # A hot name on many ids, repeated (name, id) rows, NULL names and NULL ids (made up).
    for i in range(300):
        rows.append((1000 + i % 40, "JOHN", None, None, "KE", 1 + i % 3))
    rows += [(None, "JOHN", None, None, "KE", 1), (None, "JOHN", None, None, "KE", 1),
             (5, None, None, None, "KE", 1), (4, None, None, None, "KE", 1), (None, None, None, None, "KE", 1),
             (7, "ANN", None, None, "KE", 2), (7, "ANN", None, None, "KE", 2), (9, "ZED", None, None, "", 3)]
    return rows


def _brute_force(staged, within):
    w = Window.partitionBy(*within, "clean_name").orderBy(F.col("customer_id").asc_nulls_first())
    return Counter((*[r[c] for c in within], r.customer_id, r.clean_name) for r in
                   staged.withColumn("rn", F.row_number().over(w)).where("rn > 1").collect())


def test_duplicate_name_hits_match_a_window(spark):
    staged = spark.createDataFrame(_staged_rows(), STAGED)
    for within in ([], ["batch_id"]):
        got = Counter((*[r[c] for c in within], r.customer_id, r.clean_name)
                      for r in rules.duplicate_name_hits(staged, within).collect())
        assert got == _brute_force(staged, within)


def test_duplicate_name_hits_carry_labels(spark):
    staged = spark.createDataFrame([(7, "ANN", None, None, "KE", 1), (8, "ANN", None, None, "KE", 1)], STAGED)
    [hit] = rules.duplicate_name_hits(staged).collect()
    assert (hit.table_name, hit.record_id, hit.rule_violated, hit.bad_value) == \
        (S.STG_CUSTOMERS, "8", S.RULE_DUPLICATE_NAME, "ANN")


def test_overlong_values(spark):
    staged = spark.createDataFrame([(1, "N" * 150, "1" * 51, "e@x.co", "KE", 1),
                                    (2, "N" * 151, None, None, "C" * 100, 1)], STAGED)
    got = sorted((r.record_id, r.column_name, r.value_length) for r in
                 rules.overlong_values(staged, S.CUSTOMER_WIDTHS, S.STG_CUSTOMERS, "customer_id").collect())
    assert got == [("1", "clean_phone", 51), ("2", "clean_name", 151)]


def test_revenue_too_large_for_its_column_rejects_the_line(spark):
    lines = spark.createDataFrame(
        [(1, 2_000_000_000, Decimal("9000000000.00")), (2, 3, Decimal("2.50"))],
        "order_id int, quantity int, unit_price decimal(18,2)").selectExpr(
        "*", "date'2025-01-05' as sale_date", "true as has_customer", "true as has_product",
        *[f"'' as {c}_text" for c in ("raw_quantity", "raw_sale_date", "raw_customer_id", "raw_product_id", "raw_price")])
    got = {r.order_id: r.reasons for r in lines.withColumn("reasons", loads.sales_reasons(rules.SalesCheck())).collect()}
    assert got == {1: [S.REASON_REVENUE_TOO_LARGE], 2: []}
    assert loads.sales_rule_hits(lines, rules.SalesCheck()).isEmpty()
