"""Feed jobs: staging and profiling of the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import history, profiles
from quayside.operators.staging import stage_customers, stage_products, stage_sales
from quayside.plans.common import table, working_warehouse
from quayside.sources.feed_files import read_feed_files
from quayside.sources.warehouse import Warehouse

LANDING_IDS = {
    "landing_customers": ("customers", "raw_customer_id"),
    "landing_products": ("products", "raw_product_id"),
    "landing_sales": ("sales", "raw_order_id"),
}


def _stage_into(spark: SparkSession, root: str, name: str, df: DataFrame,
                wh: Warehouse | None = None) -> DataFrame:
    wh = wh or working_warehouse(spark, root)
    wh.replace(name, df)
    return wh.table(name)


def stage_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean and type the customer feed; replaces ``staged_customers``."""
    return _stage_into(spark, root, "staged_customers",
                       stage_customers(table(spark, root, "landing_customers")))


def stage_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean and type the product feed; replaces ``staged_products``."""
    return _stage_into(spark, root, "staged_products",
                       stage_products(table(spark, root, "landing_products")))


def stage_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Type the order-line feed; replaces ``staged_sales``."""
    return _stage_into(spark, root, "staged_sales",
                       stage_sales(table(spark, root, "landing_sales")))


def landing_column_profile(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name in LANDING_IDS:
        prof = profiles.column_profile(table(spark, root, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def repeated_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name in LANDING_IDS:
        rep = profiles.repeated_rows(table(spark, root, name), name)
        out = rep if out is None else out.unionByName(rep)
    return out


def late_sales_by_batch(spark: SparkSession, root: str) -> DataFrame:
    landing = table(spark, root, "landing_sales")
    return profiles.late_sales_by_batch(stage_sales(landing).select("batch_id", "sale_date", "landed_at"))


def feed_volume_by_batch(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name, (feed, id_col) in LANDING_IDS.items():
        vol = profiles.feed_volume(table(spark, root, name), feed, id_col)
        out = vol if out is None else out.unionByName(vol)
    return out


def country_spelling_map(spark: SparkSession, root: str) -> DataFrame:
    return profiles.country_spelling_map(table(spark, root, "landing_customers"))


def phone_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.phone_format_profile(table(spark, root, "landing_customers"))


def ignored_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Landed phone, email or country changes to loaded customers that the load ignores.

    Staged values are reduced to (id, column, value, first batch) before the
    join, so an id landing thousands of times meets its dimension rows once
    per distinct value.
    """
    staged = stage_customers(table(spark, root, "landing_customers")) \
        .where(F.col("customer_id").isNotNull())
    pairs = [("phone", "clean_phone"), ("email", "clean_email"), ("country", "country")]
    new = staged.select("customer_id", "batch_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(c).alias("new_value")) for n, c in pairs])))
    new = new.groupBy("customer_id", "column_name", "new_value").agg(
        F.min("batch_id").alias("first_batch"))
    dim = table(spark, root, "dim_customer")
    old = dim.select("customer_key", F.col("source_customer_id").alias("customer_id"),
                     F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"),
                                                 F.col(n).alias("old_value")) for n, _ in pairs])))
    joined = new.join(old, ["customer_id", "column_name"], "inner")
    return (joined.where(~F.col("new_value").eqNullSafe(F.col("old_value")))
            .select("customer_key", "column_name", "new_value", "old_value",
                    F.col("first_batch").cast("int").alias("first_batch")))


def ingest_feed_files(wh: Warehouse, path: str, schema, table_name: str) -> DataFrame:
    """Land CSV feed files under ``path`` into ``table_name`` with a declared all-text schema.

    Replaces the landing table with the well-formed records, exactly as
    delivered and matched to columns by each file's own header. Appends malformed
    records (wrong field count, unparseable batch or arrival time) with their file
    name to ``quarantine_<table>``, and the unknown and missing columns of each file
    to ``feed_columns_<table>``. Returns the landed table.
    """
    feed = read_feed_files(wh.spark, path, schema)
    wh.append(f"quarantine_{table_name}", feed.malformed)
    wh.append(f"feed_columns_{table_name}", feed.columns)
    wh.replace(table_name, feed.landed)
    return wh.table(table_name)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer's record; replaces ``customer_history``."""
    return _stage_into(spark, root, "customer_history",
                       history.customer_history(stage_customers(table(spark, root, "landing_customers"))))


def off_price_sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Products sold off their list price and what that cost."""
    return history.off_price_sales(stage_sales(table(spark, root, "landing_sales")),
                                   stage_products(table(spark, root, "landing_products")))
