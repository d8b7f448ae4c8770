"""The flat sales table that BI tools import."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_from_key, month_name


def sales_mart(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact with its customer, product and calendar attributes, NULL where it has none."""
    day = date_from_key("date_key")
    in_calendar = F.when(day.between(F.lit(DEFAULT_CALENDAR_START), F.lit(DEFAULT_CALENDAR_END)), day)
    date = F.col("full_date")
    return (facts.withColumn("full_date", in_calendar)
            .join(customers.select("customer_key", "customer_name", "country"), "customer_key", "left")
            .join(products.select("product_key", "product_name", "category"), "product_key", "left")
            .select("sales_key", "order_id", "full_date", F.year(date).alias("calendar_year"),
                    F.quarter(date).alias("calendar_quarter"), F.month(date).alias("month_number"),
                    month_name(date).alias("month_name"), "customer_name", "country", "product_name", "category",
                    "quantity", "revenue", "cost", "profit"))
