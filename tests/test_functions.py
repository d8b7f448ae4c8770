"""Column functions and cleansing on small hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions.arith import ratio_or_null, safe_divide
from quayside.functions.dates import date_from_key, date_key, month_from_key, month_name, seconds_between
from quayside.functions.text import parse_int, parse_iso_date, parse_money, strip_white, text_length, trim_spaces
from quayside.operators.staging import default_country, standardize_email, standardize_name, standardize_phone


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


INT_CASES = [
    ("12", 12), (" 12 ", 12), (" 12\t", 12), ("0100", 100), ("+5", 5), ("-3", -3),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("2147483648", None),
    ("3000000000", None), ("X12", None), ("SO-12", None), ("", None), ("   ", None),
    ("4.7", None), ("3.0", None), ("1 2", None), ("１２", None), ("two", None), (None, None),
]


def test_parse_int(spark):
    got = one_column(spark, [c for c, _ in INT_CASES], parse_int)
    assert got == [e for _, e in INT_CASES]


MONEY_CASES = [
    ("5.50", "5.50"), ("5.5", "5.50"), (" 5.50 ", "5.50"), ("5", "5.00"), ("5.", "5.00"),
    (".5", "0.50"), ("-1.00", "-1.00"), ("0.00", "0.00"), ("1.2345", "1.23"), ("1.235", "1.24"),
    ("-1.235", "-1.24"), ("1.2349999", "1.23"), ("1,250.00", None), ("$4.00", None), ("n/a", None),
    ("1e3", None), ("", None), (None, None), ("9999999999999999.99", "9999999999999999.99"),
    ("9999999999999999.995", None), ("10000000000000000", None),
]


def test_parse_money(spark):
    got = one_column(spark, [c for c, _ in MONEY_CASES], parse_money)
    assert got == [None if e is None else Decimal(e) for _, e in MONEY_CASES]


DATE_CASES = [
    ("2025-02-28", dt.date(2025, 2, 28)), (" 2025-02-28 ", dt.date(2025, 2, 28)),
    ("2024-02-29", dt.date(2024, 2, 29)), ("2025-02-30", None), ("2023-02-29", None),
    ("28/02/2025", None), ("2025-2-28", None), ("2025-02-28 10:00:00", None),
    ("not a date", None), ("", None), (None, None), ("1980-01-01", dt.date(1980, 1, 1)),
]


def test_parse_iso_date(spark):
    got = one_column(spark, [c for c, _ in DATE_CASES], parse_iso_date)
    assert got == [e for _, e in DATE_CASES]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    values = ["  a b  ", "\ta\t", " a ", "", None]
    assert one_column(spark, values, trim_spaces) == ["a b", "\ta\t", " a ", "", None]
    assert one_column(spark, values, strip_white) == ["a b", "a", "a", "", None]


def test_text_length_ignores_trailing_spaces_only(spark):
    values = ["abc  ", "  abc", "abc\t", "", None]
    assert one_column(spark, values, text_length) == [3, 5, 4, 0, None]


def test_phone_standardization(spark):
    values = ["0712345678", " 0712345678 ", "+254 712 345", "+2547+12", "254712345678",
              "07", "(0712) 345", "", None, "0" + "7" * 30]
    expected = ["254712345678", "254712345678", "254 712 345", "254712", "254712345678",
                "2547", "(0712) 345", "", None, "254" + "7" * 20]
    assert one_column(spark, values, standardize_phone) == expected


def test_name_email_country(spark):
    assert one_column(spark, [" ann lee ", "straße", "éloïse", None],
                      standardize_name) == ["ANN LEE", "STRASSE", "ÉLOÏSE", None]
    assert one_column(spark, ["  Ann@X.CO ", None], standardize_email) == ["ann@x.co", None]
    assert one_column(spark, [None, "   ", " KE ", "\tke"], default_country) == \
        ["Unknown", "", "KE", "\tke"]


def test_date_keys(spark):
    d = [dt.date(2024, 2, 29), dt.date(1999, 12, 31), None]
    assert one_column(spark, d, date_key, "date") == [20240229, 19991231, None]
    keys = [20240229, 20230229, 20241301, 20240100, 0, -20240101, None]
    assert one_column(spark, keys, date_from_key, "int") == \
        [dt.date(2024, 2, 29), None, None, None, None, None, None]
    assert one_column(spark, keys, month_from_key, "int")[:3] == \
        [dt.date(2024, 2, 1), dt.date(2023, 2, 1), None]
    assert one_column(spark, [dt.date(2024, 3, 5)], month_name, "date") == ["March"]


def test_seconds_between_counts_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000)),
         (dt.datetime(2024, 1, 1, 0, 0, 0, 100000), dt.datetime(2024, 1, 1, 0, 0, 0, 900000))],
        "a timestamp_ntz, b timestamp_ntz")
    assert [r.s for r in df.select(seconds_between("a", "b").alias("s")).collect()] == [1, 0]


@pytest.mark.parametrize("a,b,safe,ratio", [(1, 4, 0.25, 0.25), (1, 0, 0.0, None), (1, None, 0.0, None),
                                            (None, 2, None, None)])
def test_division(spark, a, b, safe, ratio):
    df = spark.createDataFrame([(a, b)], "a int, b int")
    row = df.select(safe_divide("a", "b").alias("s"), ratio_or_null("a", "b").alias("r")).first()
    assert (row.s, row.r) == (safe, ratio)
