"""Staging: clean and type each feed, one staged row per landing row.

Each function is a single narrow projection (no shuffle), so Catalyst prunes
unused landing columns at the scan and keeps the work in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import parse_int, parse_iso_date, parse_money, trim_spaces

UNKNOWN_COUNTRY = "Unknown"
UNASSIGNED_CATEGORY = "Unassigned"
# A local number starts with this prefix and is rewritten with the country code.
LOCAL_PREFIX = "07"
COUNTRY_CODE = "254"


def standardize_name(raw: Column) -> Column:
    """Trim spaces and upper-case (full Unicode: 'ß' becomes 'SS')."""
    return F.upper(trim_spaces(raw))


def standardize_phone(raw: Column) -> Column:
    """'07…' becomes '254' + characters 2 to 21; '+…' loses every '+'; else as trimmed."""
    p = trim_spaces(raw)
    return (F.when(p.startswith(LOCAL_PREFIX),
                   F.concat(F.lit(COUNTRY_CODE), F.substring(p, 2, 20)))
            .when(p.startswith("+"), F.replace(p, F.lit("+"), F.lit("")))
            .otherwise(p))


def standardize_email(raw: Column) -> Column:
    return F.lower(trim_spaces(raw))


def default_country(raw: Column) -> Column:
    """Trim spaces; NULL becomes 'Unknown', a blank stays empty."""
    return F.coalesce(trim_spaces(raw), F.lit(UNKNOWN_COUNTRY))


def stage_customers(landing: DataFrame) -> DataFrame:
    return landing.select(
        parse_int("raw_customer_id").alias("customer_id"),
        standardize_name(F.col("raw_name")).alias("clean_name"),
        standardize_phone(F.col("raw_phone")).alias("clean_phone"),
        standardize_email(F.col("raw_email")).alias("clean_email"),
        default_country(F.col("raw_country")).alias("country"),
        F.col("batch_id").cast("int").alias("batch_id"),
        F.col("landed_at"),
    )


def stage_products(landing: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed products; ``keep_raw`` adds ``raw_price_text`` (the price, spaces trimmed)."""
    category = trim_spaces("raw_category")
    missing = category.isNull() | (category == "")
    raw = [trim_spaces("raw_price").alias("raw_price_text")] if keep_raw else []
    return landing.select(
        parse_int("raw_product_id").alias("product_id"),
        trim_spaces("raw_product_name").alias("clean_product_name"),
        F.when(missing, F.lit(UNASSIGNED_CATEGORY)).otherwise(category).alias("category"),
        missing.alias("category_missing"),
        parse_money("raw_price").alias("standard_price"),
        F.col("batch_id").cast("int").alias("batch_id"),
        F.col("landed_at"),
        *raw,
    )


SALES_RAW_REPORTED = ("raw_customer_id", "raw_product_id", "raw_sale_date", "raw_quantity", "raw_price")


def stage_sales(landing: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed order lines; ``keep_raw`` adds ``<raw column>_text`` (spaces trimmed) for
    the raw values the sales rules report."""
    raw = [trim_spaces(r).alias(f"{r}_text") for r in SALES_RAW_REPORTED] if keep_raw else []
    return landing.select(
        parse_int("raw_order_id").alias("order_id"),
        parse_int("raw_customer_id").alias("customer_id"),
        parse_int("raw_product_id").alias("product_id"),
        parse_iso_date("raw_sale_date").alias("sale_date"),
        parse_int("raw_quantity").alias("quantity"),
        parse_money("raw_price").alias("unit_price"),
        F.col("batch_id").cast("int").alias("batch_id"),
        F.col("landed_at"),
        *raw,
    )
