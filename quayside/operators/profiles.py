"""Feed profiling: column statistics, repeats, lateness, volumes and value shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import is_blank, parse_int, parse_iso_date, parse_money, trim_spaces
from quayside.operators.rules import phone_has_bad_length
from quayside.operators.staging import default_country, standardize_phone

# How staging reads each raw column that it types; other raw columns stay text.
PARSERS = {
    "raw_customer_id": parse_int, "raw_product_id": parse_int, "raw_order_id": parse_int,
    "raw_quantity": parse_int, "raw_price": parse_money, "raw_sale_date": parse_iso_date,
}


def column_profile(landing: DataFrame, table_name: str) -> DataFrame:
    """One row per ``raw_`` column: rows, NULLs, blanks, distinct values, max length, unparseable.

    All columns are profiled in a single aggregation over the table.
    """
    cols = [c for c in landing.columns if c.startswith("raw_")]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if(v.isNotNull() & is_blank(v)).alias(f"{c}__blanks"),
            F.count_distinct(v).cast("long").alias(f"{c}__distinct"),
            F.max(F.length(v)).cast("int").alias(f"{c}__maxlen"),
        ]
        parser = PARSERS.get(c)
        bad = (F.count_if(v.isNotNull() & ~is_blank(v) & parser(v).isNull())
               if parser else F.lit(None)).cast("long")
        aggs.append(bad.alias(f"{c}__unparseable"))
    wide = landing.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
        F.col(f"{c}__blanks").alias("blanks"), F.col(f"{c}__distinct").alias("distinct_values"),
        F.col(f"{c}__maxlen").alias("max_length"),
        F.col(f"{c}__unparseable").alias("unparseable")) for c in cols])
    return wide.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"),
                       F.inline(rows)).select(
        "table_name", "column_name", "rows", "nulls", "blanks", "distinct_values",
        "max_length", "unparseable")


def repeated_rows(landing: DataFrame, table_name: str) -> DataFrame:
    """Per batch: groups of two or more rows equal in every column, and the extra rows."""
    groups = landing.groupBy(*landing.columns).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= 2)
    return groups.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("repeated_groups"),
        F.sum(F.col("_n") - 1).cast("long").alias("extra_rows")) \
        .select(F.lit(table_name).alias("table_name"), "batch_id", "repeated_groups", "extra_rows")


def late_sales_by_batch(staged_sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    lag = F.datediff(F.to_date("landed_at"), F.col("sale_date"))
    return staged_sales.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("sale_date").isNotNull()).alias("dated"),
        F.count_if(lag > late_after_days).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"))


def feed_volume(landing: DataFrame, feed: str, id_col: str) -> DataFrame:
    return landing.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(parse_int(id_col)).cast("long").alias("distinct_ids"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at")).select(
        F.lit(feed).alias("feed"), "batch_id", "rows", "distinct_ids",
        "first_landed_at", "last_landed_at")


def country_spelling_map(landing_customers: DataFrame) -> DataFrame:
    """Each raw country spelling, the country staging makes of it, rows and distinct ids."""
    rows = landing_customers.select(
        "raw_country", parse_int("raw_customer_id").alias("customer_id"),
        default_country(F.col("raw_country")).alias("staged_country"))
    return rows.groupBy("raw_country").agg(
        F.first("staged_country").alias("staged_country"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").cast("long").alias("customers"))


def phone_shape(raw: Column) -> Column:
    """Spaces trimmed and every ASCII digit replaced by '9'; 'NULL' for NULL."""
    return F.coalesce(F.regexp_replace(trim_spaces(raw), "[0-9]", "9"), F.lit("NULL"))


def phone_format_profile(landing_customers: DataFrame) -> DataFrame:
    """Rows per phone shape, how many pass the length rule after cleaning, and an example."""
    rows = landing_customers.select(phone_shape(F.col("raw_phone")).alias("shape"),
                                    standardize_phone(F.col("raw_phone")).alias("clean_phone"))
    passing = ~F.coalesce(phone_has_bad_length(F.col("clean_phone")), F.lit(False))
    return rows.groupBy("shape").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(passing).alias("passing"),
        F.min("clean_phone").alias("example"))
