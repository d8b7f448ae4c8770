"""What changed over time: customer versions and the list price in force on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.operators.rules import email_is_invalid, phone_has_bad_length

CUSTOMER_VALUES = ["clean_name", "clean_phone", "clean_email", "country"]


def customer_history(staged: DataFrame) -> DataFrame:
    """Every version of each customer's record and when it was valid.

    Rows without an id, with an invalid email or phone, or with an overlong value are
    left out. Rows of one customer that landed together leave one, the last by value.
    A version begins where any value differs from the row before, NULL equal to NULL.
    """
    fits = [F.coalesce(F.length(c) <= width, F.lit(True)) for c, width in S.CUSTOMER_WIDTHS.items()]
    clean = staged.where(F.col("customer_id").isNotNull() & ~email_is_invalid(F.col("clean_email"))
                         & ~phone_has_bad_length(F.col("clean_phone")))
    for fit in fits:
        clean = clean.where(fit)
    landed = clean.groupBy("customer_id", "landed_at").agg(F.max(F.struct(*CUSTOMER_VALUES)).alias("record"))
    in_time = Window.partitionBy("customer_id").orderBy("landed_at")
    versions = (landed.withColumn("previous", F.lag("record").over(in_time))
                .where(~F.col("record").eqNullSafe(F.col("previous"))))
    valid_to = F.lead("landed_at").over(in_time)
    return versions.select(
        "customer_id", F.row_number().over(in_time).cast("long").alias("version"), "record.*",
        F.col("landed_at").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_active"))


def off_price_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: order lines below, above and without the list price of their sale date.

    The list price of a day is that of the latest delivery landed by then. Lines are
    summed per product, day and price first, so a product with very many lines
    is ordered in few rows.
    """
    lines = (sales.where("product_id is not null and sale_date is not null and quantity > 0 and unit_price >= 0")
             .groupBy("product_id", F.col("sale_date").alias("day"), "unit_price")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))
    prices = (products.where("product_id is not null and standard_price >= 0")
              .groupBy("product_id", F.to_date("landed_at").alias("day"))
              .agg(F.max(F.struct("landed_at", "standard_price"))["standard_price"].alias("price")))
    # Deliveries have no lines and sort before the sales of their day.
    so_far = Window.partitionBy("product_id").orderBy("day", F.col("lines").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    listed = (lines.unionByName(prices, allowMissingColumns=True)
              .withColumn("list_price", F.last("price", ignorenulls=True).over(so_far)).where("lines is not null"))
    above = F.col("unit_price") - F.col("list_price")

    def lines_where(condition):
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    return listed.groupBy("product_id").agg(
        F.sum("lines").alias("lines"),
        lines_where(F.col("list_price").isNull()).alias("unlisted_lines"),
        lines_where(above < 0).alias("below_list"),
        lines_where(above > 0).alias("above_list"),
        F.coalesce(F.sum(F.col("units").cast("decimal(18,0)") * above), F.lit(0)).cast("decimal(38,2)").alias("price_gap"))
